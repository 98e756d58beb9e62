"""Extract the main text of web pages using composite text density; see `kernels/density.py`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from criticlens.llm.batches import map_slices
from criticlens.llm.expressions import null_to_empty
from criticlens.llm.kernels.density import main_text


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract `text` and its length `n_chars` from each row's full `html`, without a shuffle.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with a newline. A `<br>` also ends a block.

    Null pages, empty pages and pages without main text yield an empty string. Malformed, truncated
    and deeply nested markup is parsed on a best-effort basis. Density ties go to the innermost or
    last subtree. All rows are kept, and existing `text` or `n_chars` columns are overwritten.
    """
    text = map_slices(
        null_to_empty("html"),
        lambda batch: [*map(main_text, batch.to_pylist())],
        "string",
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )
