"""Column expressions that format numbers, and split, quote and clean text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

NOT_AVAILABLE = "N/A"


def or_not_available(text: Column) -> Column:
    """Replace null with `N/A`."""
    return coalesce(text, lit(NOT_AVAILABLE))


def format_thousands(count: Column) -> Column:
    """Format an integer with thousands separators, such as `2,000,000`."""
    return format_number(count, 0)


def _exact_digits_sql(value: str) -> str:
    """Build SQL for the exact decimal digits of a large, integer-valued double: a significand times a power of two.

    The product is stored in base-10^9 limbs. A left shift of up to nine bits never carries beyond
    the next limb, because 2^9 divides 10^9.
    """
    exponent = f"(int(log2(abs({value}))) - 53)"
    base = 10**9
    significand = f"bigint(abs({value}) / pow(2, {exponent}))"
    shift = f"least(9, {exponent} - done)"
    return f"""aggregate(
        sequence(0, {exponent} - 1, 9),
        concat(array({significand} % {base}, {significand} div {base}), array_repeat(0L, 33)),
        (parts, done) -> transform(parts, (part, i) ->
            shiftleft(part, {shift}) % {base} + coalesce(shiftleft(get(parts, i - 1), {shift}) div {base}, 0L)),
        parts -> trim(LEADING '0' FROM array_join(transform(reverse(parts), part -> lpad(part, 9, '0')), '')))"""


def format_fixed_decimals(col_name: str, decimals: int) -> Column:
    """Format a double column with a fixed number of decimal places, matching C and Python; null if not finite.

    C, Python and `format_number` all round the binary value half to even, whereas `round` and `format_string`
    start from the shortest decimal representation and round 2.675 to 2.68. `format_number` needs two
    workarounds: it misrounds a value of half a unit in the last decimal place, and it drops decimals beyond 17 digits.
    """
    value = f"`{col_name}`"
    pattern = f"'0.{'0' * decimals}'"
    half_unit = float(f"0.5e-{decimals}")
    corrected_sql = f"if(abs({value}) = {half_unit}D, signum({value}) * {half_unit:.{decimals}f}D, {value})"
    split_format_sql = f"concat(bigint({value}), right(format_number({value} % 1, {pattern}), {decimals + 1}))"
    large_integer_sql = f"concat(if({value} < 0, '-', ''), {_exact_digits_sql(value)}, '.{'0' * decimals}')"
    return expr(
        f"case when abs({value}) between {2**52 / 10**decimals}D and 9e18 then {split_format_sql} "
        f"when abs({value}) < 9e18 then format_number({corrected_sql}, {pattern}) "
        f"when abs({value}) < double('inf') then {large_integer_sql} end"
    )


def sanitize_file_name(name: Column) -> Column:
    """Replace each code point that is unsafe in a file name with an underscore."""
    return regexp_replace(name, "[^A-Za-z0-9_.-]", "_")


def to_folder_name(name: Column) -> Column:
    """Build a short, safe folder name. A hash suffix avoids collisions, even on case-insensitive file systems."""
    return concat(substring(sanitize_file_name(name), 1, 64), lit("-"), md5(name))


def quote_csv_field(field: Column) -> Column:
    """Quote and escape a CSV field only if it contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[,"\n\r]'), quoted).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, preserving the quotes in each field."""
    return regexp_extract_all(
        concat(lit(","), line), lit(r',([^",]*+(?:"[^"]*+"?[^",]*+)*+)'), 1
    )


def csv_unquoted(field: Column) -> Column:
    """Unquote a CSV field, unescaping doubled quotes inside quoted sections."""
    return when(
        field.contains('"'), regexp_replace(field, r'"([^"]*+)"?+(?=("?))', "$1$2")
    ).otherwise(field)
