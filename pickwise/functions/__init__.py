"""Column expressions shared by the operators.

Everything here builds JVM-side Spark expressions (higher-order array
functions, regular expressions, hashing), so it stays inside whole-stage code
generation and never calls back into Python per row.
"""

from pickwise.functions.cells import (
    CELL_TYPE,
    CELLS_TYPE,
    cell_value,
    drop_zero_cells,
    format_number,
    libsvm_line,
    sum_of_squares,
)
from pickwise.functions.hashing import hash_fraction_key, seeded_unit_hash, keep_by_hash

__all__ = [
    "CELL_TYPE",
    "CELLS_TYPE",
    "cell_value",
    "drop_zero_cells",
    "format_number",
    "libsvm_line",
    "sum_of_squares",
    "hash_fraction_key",
    "seeded_unit_hash",
    "keep_by_hash",
]
