"""Column-level functions (native Spark expressions, never Python UDFs)."""

from macrolake.functions.dates import (
    parse_day_first, parse_quarter_code, quarter_start, year_quarter_date)
from macrolake.functions.numbers import (
    finite_or_null, lenient_number, safe_log, safe_ratio, format_value, ar1_to_quarterly)
from macrolake.functions.text import ascii_names, code_prefix
