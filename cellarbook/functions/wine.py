"""Extract wine attributes from a product's name, code and drinking window."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, translate, trim, when

from cellarbook.functions.text import first_capture


def vintage(product_name: Column) -> Column:
    """Extract the first four consecutive ASCII digits in the name. They are not validated as a plausible year."""
    return first_capture(product_name, "([0-9]{4})").cast("int")


def region_code(product_code: Column) -> Column:
    """Return the first two characters of the product code unchanged, or null if the code is null or empty."""
    return when(product_code != "", substring(product_code, 1, 2))


def drink_start_year(drink_date: Column) -> Column:
    """Extract the start year of a drinking window such as ``2018 - 2021``; null unless the text contains two years."""
    return first_capture(drink_date, "(?s)([0-9]{4}).*?[0-9]{4}").cast("int")


def drink_end_year(drink_date: Column) -> Column:
    """Extract the end year of a drinking window; null unless the text contains two years."""
    return first_capture(drink_date, "(?s)[0-9]{4}.*?([0-9]{4})").cast("int")


def name_stem(product_name: Column) -> Column:
    """Return a vintage-independent name by removing digits, lowercasing ASCII letters and collapsing spaces."""
    normalized = translate(
        product_name, string.ascii_uppercase + string.digits, string.ascii_lowercase
    )
    return trim(regexp_replace(normalized, " {2,}", " "))
