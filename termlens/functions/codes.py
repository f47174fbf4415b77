"""The registrar's codes for grades and funding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Final grades, from fail to excellent.
GRADES = (2, 3, 4, 5)
FAIL, EXCELLENT = GRADES[0], GRADES[-1]

# Report labels for the two funding codes: state-funded and fee-paying.
FUNDING_LABELS = {"1": "бюджет", "2": "контракт"}


def is_grade(grade_col: str = "namer_level") -> Column:
    """Check whether the string exactly matches a valid grade; ``' 5'`` and ``'4.0'`` do not."""
    return col(grade_col).isin([str(grade) for grade in GRADES])


def parse_grade(grade_col: str = "namer_level") -> Column:
    """Parse the grade as an integer, returning null for invalid grades."""
    return when(is_grade(grade_col), col(grade_col).try_cast("int"))


def funding_label(code_col: str = "name_osno") -> Column:
    """Map a funding code to its label. Unknown codes and nulls pass through unchanged."""
    label_exprs = [
        when(col(code_col) == code, label) for code, label in FUNDING_LABELS.items()
    ]
    return coalesce(*label_exprs, col(code_col))
