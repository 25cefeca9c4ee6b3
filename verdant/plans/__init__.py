"""Jobs and queries built from the operators: facts, daily jobs, warehouse loads, reports, audits."""
