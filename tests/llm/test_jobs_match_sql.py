import duckdb
import pytest

from tests.sql_comparison import diff_against_sql
from wayledger.llm import job_sql, jobs
from wayledger.llm.corpus import SCHEMAS


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.url_verdicts, job_sql.URL_VERDICTS_SQL),
        (jobs.exact_copies, job_sql.EXACT_COPIES_SQL),
        (jobs.near_copies, job_sql.NEAR_COPIES_SQL),
    ],
    ids=["url_verdicts", "exact_copies", "near_copies"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    assert diff_against_sql(conn, job(spark, sample_dir).toArrow(), sql) == {}
