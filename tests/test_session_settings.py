"""Results do not depend on the session time zone or on ANSI mode."""

import os
import subprocess
import sys

from applens.jobs import catalogue
from tests.conftest import tables


def test_writing_jobs_run_on_a_session_without_settings(scratch):
    code = (
        "import sys; from pyspark.sql import SparkSession; from applens.jobs import catalogue\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "assert catalogue.clean_listings_table(spark, sys.argv[1]).count() > 0"
    )
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_")} | {"SPARK_CONF_DIR": scratch, "TMPDIR": scratch}
    run = subprocess.run([sys.executable, "-c", code, tables("sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
