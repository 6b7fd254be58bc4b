import pytest

from quotelens import jobs
from quotelens.reference_sql import BOARD_SQL, with_as_of
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir

BOARDS = sorted(BOARD_SQL)

# Dates that exercise ordinary periods, a year end and the ISO-year edge.
AS_OF = ["2024-01-24", "2024-12-30", "2023-12-31"]


@pytest.mark.parametrize("name", BOARDS)
@pytest.mark.parametrize("as_of", AS_OF)
def test_board_matches_reference(spark, duck_sf001, name, as_of):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"), as_of=as_of)
    expected, names = duck_rows(duck_sf001, with_as_of(BOARD_SQL[name], as_of))
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected, f"{name} {as_of}")
