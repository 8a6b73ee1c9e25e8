SELECT * FROM ${lockstep_pairs}
