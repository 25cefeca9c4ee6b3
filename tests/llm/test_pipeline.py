"""The corpus pipeline on invented documents, with cases planted for each stage."""

import random
import tempfile

import corpus_pipeline


def prose(rnd, n):
    return " ".join("".join(rnd.choice(["an", "be", "co", "di", "er", "fu"]) for _ in range(rnd.choice([1, 2, 3, 4]))) for _ in range(n))


def write_tables(spark):
    rnd = random.Random(11)
    item = prose(rnd, 40)
    texts = {i: prose(rnd, rnd.randint(60, 200)) for i in range(150)}
    toxic, leaked, copies = set(range(0, 30, 3)), {40, 41}, {60: 50, 61: 50, 71: 70}
    for i in toxic:  # insults made up for the test
        texts[i] += " you stupid idiot, you moron"
    for i in leaked:
        texts[i] = f"{texts[i]} {item} {prose(rnd, 20)}"
    for i, of in copies.items():
        texts[i] = texts[of]
    rows = [(i, t, "en" if i % 3 else "de", f"src{i % 4}", len(t)) for i, t in texts.items()] + [(200, None, None, None, None), (201, "", "en", "src1", 0)]
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(150) if i % 2], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, toxic | leaked | set(copies), len(texts)


def test_planted_documents_go_and_clean_ones_reach_the_files(spark):
    root, unwanted, n = write_tables(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, root), "test")
        assert docs.columns == before.columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert {i for i in kept if i < 200} == set(range(n)) - unwanted
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, docs, root), "test")
    chosen = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == docs.columns and len(chosen) == len(set(chosen)) and set(chosen) <= kept and len(chosen) > len(kept) / 2
    tokens = corpus_pipeline.write_tokens(spark, mixed, root).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(chosen) and min(r.start for r in tokens) == 0


def test_no_documents(spark):
    root, _, _ = write_tables(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
    assert docs.count() == 0
