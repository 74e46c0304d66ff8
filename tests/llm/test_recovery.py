"""Job results are unaffected by stage retries."""

from functools import partial

import corpus_pipeline
from sparkroster.catalog import get_module_jobs
from sparkroster.llm import queries
from tests.support.losses import assert_same_rows_under_shuffle_loss


def test_jobs_and_pipeline_recover_from_lost_shuffle_output(
    spark, mixed_dir, sample_dir
):
    jobs = {
        name: partial(job, spark, mixed_dir)
        for name, job in get_module_jobs(queries).items()
    }
    jobs["nearest_neighbours"] = partial(queries.nearest_neighbours, spark, sample_dir)
    jobs["pipeline"] = partial(corpus_pipeline.run, spark, mixed_dir)
    assert_same_rows_under_shuffle_loss(spark, jobs)
