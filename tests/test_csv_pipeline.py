"""The batch job from CSV lines gives the scores that the same loans get as a table."""

import datetime
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from loanwise.jobs import job
from loanwise.plans import pipeline
from tests.conftest import data_dir
from tests.csv_lines_reference import read
from tests.oracle import compare

AS_OF = "2019-04-01 00:00:00"


def test_an_unknown_policy_ends_the_job_before_it_writes(spark, fresh_root):
    root = os.path.join(fresh_root, "none")
    with pytest.raises(ValueError, match="no complete scoring policy"):
        pipeline.run_csv_pipeline(spark, data_dir("odd"), root, "absent", AS_OF, "lw_csv")
    assert not os.path.exists(root)
