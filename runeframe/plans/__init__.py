"""Ready-made jobs: ``job(spark, data_dir) -> DataFrame``. Each reads the stored tables of one data
folder and runs one operator chain with its default parameters."""
