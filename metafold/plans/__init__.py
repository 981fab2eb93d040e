"""Table loads and reports. Each module pairs DataFrame functions with job entries of
the form ``job(spark, root)``, where ``root`` is the folder holding the landed tables."""
