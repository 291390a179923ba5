"""Whole jobs.  Each public function takes ``(spark, folder)``, reads the
delivered tables in ``folder``, runs one job and returns its result as a
DataFrame.  Jobs that write files put them in a fresh folder inside the
shared folder named by ``spark.checkpoint.dir``."""
