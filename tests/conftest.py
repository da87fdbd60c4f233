import pyarrow.parquet as pq
import pytest

from linkrank.plans.scratch import scratch_scope
from linkrank.plans.skew import ROWS_PER_PART_SETTING
from linkrank.session import build_session, session_settings
from linkrank.sources.tables import SCHEMAS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def session():
    settings = {
        # Retry a failed task once, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark = build_session("linkrank tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope():
        yield session


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small tables: split skewed keys, multiple partitions and shuffle joins."""
    settings = {
        ROWS_PER_PART_SETTING: "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def small_blocks(spark):
    """Partition graphs with on the order of 10,000 edges into several blocks."""
    with session_settings(spark, {ROWS_PER_PART_SETTING: "6000"}):
        yield


def _write_tables(output_dir, tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(session, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(session, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), {})
