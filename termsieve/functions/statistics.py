"""Statistics for a 2x2 contingency table of document counts.

Throughout the library, ``n`` is the total number of documents, ``nc`` the number in a category,
``nt`` the number containing a term, and ``a`` the number in the category that contain the term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, log, log1p, sequence, sqrt, when

_LARGEST_SAFE_FACTOR = math.isqrt(2**63 - 1)
_DEKKER_SPLIT_FACTOR = f"{2**27 + 1}D"
_POWER_SERIES_THRESHOLD = 8.0
_EXPANSION_STEPS = 60


def excess(a: str, nc: str, nt: str, n: str) -> str:
    """Build SQL for ``a*n - nc*nt``, which is positive when a term occurs more than expected.

    The two products are close, so they are subtracted exactly before casting to double to avoid
    catastrophic cancellation. Counts whose products could overflow 64 bits fall back to slower
    decimal arithmetic.
    """
    decimal_sql = "{} * {} - {} * {}".format(
        *(f"CAST({x} AS DECIMAL(19))" for x in (a, n, nc, nt))
    )
    return f"""if(greatest({a}, {nc}, {nt}, {n}) <= {_LARGEST_SAFE_FACTOR},
                  double({a} * {n} - {nc} * {nt}),
                  double({decimal_sql}))"""


def margin_product(count: str, n: str) -> str:
    """Build SQL for ``count * (n - count)``, the product of the row totals or column totals."""
    return f"(double({count}) * double({n} - {count}))"


def chi_squared(a: str, nc: str, nt: str, n: str) -> list[str]:
    """Build select expressions chained by lateral column aliases, from ``excess`` to ``chi2``.

    ``chi2`` is Pearson's ``n * excess**2 / (nc * (n - nc) * nt * (n - nt))``, or null when the
    denominator is zero. Rounding errors in the products are compensated, so the result is
    correctly rounded for up to 190 million documents; beyond that, only the last bits may differ.
    Equal fractions thus give equal scores, so ties are broken by term, not floating-point error.
    """
    return [
        f"{excess(a, nc, nt, n)} AS excess",
        f"double({n}) AS _n",
        f"{margin_product(nc, n)} AS _rows",
        f"{margin_product(nt, n)} AS _columns",
        "excess * excess AS _square",
        "_rows * _columns AS _divisor",
        "try_divide(excess * excess * _n, _rows * _columns) AS _estimate",
        *map(
            _high_half,
            ("excess", "_n", "_rows", "_columns", "_square", "_divisor", "_estimate"),
        ),
        f"""_estimate + try_divide(
                _square * _n - _estimate * _divisor
                - {_product_error("_estimate", "_divisor")}
                + {_product_error("_square", "_n")}
                + {_product_error("excess", "excess")} * _n
                - {_product_error("_rows", "_columns")} * _estimate,
                _divisor) AS chi2""",
    ]


def _high_half(x: str) -> str:
    """Build SQL for the 26 most significant bits of a double. Products of such halves are exact."""
    return f"{x} * {_DEKKER_SPLIT_FACTOR} - ({x} * {_DEKKER_SPLIT_FACTOR} - {x}) AS {x}_high"


def _product_error(x: str, y: str) -> str:
    """Build SQL for the exact product of two doubles minus the rounded one (Dekker, 1971)."""
    x_low = f"({x} - {x}_high)"
    y_low = f"({y} - {y}_high)"
    return f"""({x}_high * {y}_high - {x} * {y}
                + {x}_high * {y_low} + {x_low} * {y}_high + {x_low} * {y_low})"""


def g_score(a: Column, nc: Column, nt: Column, n: Column, difference: Column) -> Column:
    """Compute the likelihood-ratio statistic, ``2 * sum(O * ln(O / E))`` over non-empty cells.

    Every cell deviates from its expected count by ``difference / n`` in either direction, so
    ``log1p`` can be used to preserve precision for weak associations.
    """

    def score_cell(
        observed: Column, row_sum: Column, col_sum: Column, deviation: Column
    ) -> Column:
        log_ratio = log1p(deviation / (row_sum.cast("double") * col_sum))
        return when(observed > 0, observed * log_ratio).otherwise(0.0)

    return 2 * (
        score_cell(a, nc, nt, difference)
        + score_cell(nt - a, n - nc, nt, -difference)
        + score_cell(nc - a, nc, n - nt, -difference)
        + score_cell(n - nc - nt + a, n - nc, n - nt, difference)
    )


def log10_p_value(chi2: Column) -> Column:
    """Compute log10 of the chi-squared upper-tail probability with one degree of freedom.

    The tail is twice the normal tail at ``z = sqrt(chi2)``. Small scores use the power series of
    the normal integral and large ones use Laplace's continued fraction. Working in log space keeps
    the result finite when the probability itself would underflow a double.
    """
    z = sqrt(chi2)
    steps = sequence(lit(_EXPANSION_STEPS), lit(1))
    log_density = math.log(2 / math.pi) / 2 - chi2 / 2
    series = aggregate(steps, lit(1.0), lambda acc, i: 1 + acc * chi2 / (2 * i + 1))
    continued_fraction = aggregate(steps, z, lambda acc, i: z + i / acc)
    log_tail = when(
        chi2 < _POWER_SERIES_THRESHOLD, log1p(-exp(log_density) * z * series)
    ).otherwise(log_density - log(continued_fraction))
    return log_tail / math.log(10)
