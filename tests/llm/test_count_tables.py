import numpy as np
import pytest

from tarebook.llm.count_tables import build_count_table
from tests.llm.corpus import documents


def compute_cell_counts(
    spark, texts: list[str], shape: tuple[int, int], repeats: int = 1
) -> dict[int, int]:
    """Count the cell indices listed in `texts`, with each occurrence counted `repeats` times."""

    def parse_cell_indices(batch):
        return np.array(" ".join(batch.to_pylist()).split(), np.int64).repeat(repeats)

    def get_nonzero_cells(row_indices, counts):
        row, column = counts.nonzero()
        return row_indices[row] * shape[1] + column, counts[row, column]

    text_df = documents(spark, texts).select("text")
    return dict(
        build_count_table(
            text_df, parse_cell_indices, shape, get_nonzero_cells, "cell LONG, n DOUBLE"
        ).collect()
    )


@pytest.mark.parametrize("shape", [(1001, 7), (3, 70_000), (1 << 30, 129)])
def test_counts_boundary_cells(spark, shape):
    last_cell = shape[0] * shape[1] - 1
    texts = [f"0 {last_cell} 6 7", "", f"{last_cell} {last_cell} 7", "0"]
    assert compute_cell_counts(spark, texts, shape) == {0: 2, 6: 1, 7: 2, last_cell: 3}


def test_handles_heavily_skewed_cell_counts(spark):
    assert compute_cell_counts(spark, ["5 5 5", "5 9"], (4, 4), 1_500_000) == {
        5: 6_000_000,
        9: 1_500_000,
    }


def test_blank_input_returns_no_rows(spark):
    assert compute_cell_counts(spark, ["", " "], (0, 9)) == {}
