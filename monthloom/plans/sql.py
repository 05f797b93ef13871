"""SQL fragments shared by the ``sql`` modules.

Those modules provide DuckDB reference queries that the tests compare with the Spark jobs. Besides
the input tables, they read ``cleaned_trips`` and ``cleaned_incidents``, which the tests compute in
Python and which contain every raw row with its silver columns and ``rejection_reason``.
"""


def divide_half_up(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides non-negative integers, rounding half up with integer arithmetic."""
    scale = 10**digits
    return f"((2 * {scale} * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / {scale}"


def total(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 if there are no values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(20,2)"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return rf"regexp_replace({text}, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')"


def time_features(value: str, mean_name: str, lead_name: str) -> str:
    """Return SQL for a panel's lags, trailing means and leads over a window named ``series``."""
    lags = [f"lag({value}, {k}) OVER series AS n_lag_{k}" for k in (1, 7, 14, 28)]
    trailing_sum = (
        f"sum({value}) OVER (series ROWS BETWEEN {{}} PRECEDING AND 1 PRECEDING)"
    )
    means = [f"""CASE WHEN lag({value}, {k}) OVER series IS NOT NULL THEN
            {divide_half_up(trailing_sum.format(k), str(k), 3)}
            END AS {mean_name.format(k)}""" for k in (7, 28)]
    leads = [f"lead({value}, {k}) OVER series AS {lead_name.format(k)}" for k in (3, 7)]
    return ", ".join([*lags, *means, *leads])
