import pytest

from tests.helpers import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use few shuffle partitions to cut task overhead on tiny inputs. Undo the jobs' Arrow batch size on teardown."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        },
    ):
        yield
