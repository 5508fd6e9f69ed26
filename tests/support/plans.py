"""Reading physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_query_plan(result: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        result.explain("formatted")
    return printed.getvalue()


def find_plan_nodes(plan: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}.*\n(?:.+\n)*", plan, re.MULTILINE)
