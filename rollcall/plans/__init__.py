"""End-to-end jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root, **parameters)``; parameters default to the
values a site report would use. Jobs whose purpose includes writing an
output (a report file, a next table) write it under the session's shared
folder (``spark.checkpoint.dir``) and return the result rows.
"""
