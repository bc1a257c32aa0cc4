"""Named jobs over a folder of tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes the operators.  Jobs that also
write output take an output folder as well; see each module.
"""
