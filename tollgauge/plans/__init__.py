"""End-to-end jobs.  Each ``job(spark, data_dir, ...)`` reads the raw tables under
``data_dir``, composes operators and returns the result ``DataFrame``; jobs that save
results also write them under a fresh run folder (see ``runtime.run_folder``)."""
