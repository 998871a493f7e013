"""Jobs that read, validate, aggregate and write; and named queries over a
folder of tables (:mod:`txlens.plans.catalog`)."""
