"""Extract the main text of web pages using the line-block distribution (text density).

Each page is stripped to a list of lines, with blank lines inserted at container boundaries. A line
block is a sliding window of a few lines, and its density is its number of non-link characters.
Density rises sharply where prose begins and drops to zero where it ends.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.batches import Batches, iter_chunks
from countinghouse.llm.html_blocks import Element, Line, strip_markup

BLOCK_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# Score multiplier, applied once per signal: article markup, main markup, and a headline.
MARKED_TEXT_FACTOR = 4


def extract_main_text(
    pages: DataFrame,
    block_lines: int = BLOCK_LINES,
    min_density: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` extracted from its `html`.

    Text blocks are joined with newlines. Within a block, character references are decoded and
    whitespace is collapsed. Null or empty HTML, and pages without prose, yield an empty string.
    Malformed markup is parsed on a best-effort basis. Null ids and duplicate rows pass through, and
    other columns are dropped. Pages are processed independently, so there is no shuffle.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches, "html", 2**22):
            html_pages = batch["html"].to_pylist()
            texts = [
                extract_page_text(page or "", block_lines, min_density)
                for page in html_pages
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    pages = pages.select("page_id", "url", F.col("html").cast("string"))
    return pages.mapInArrow(
        extract_batches, f"{pages.drop('html').schema.toDDL()}, text string"
    )


def extract_page_text(
    page: str,
    block_lines: int = BLOCK_LINES,
    min_density: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return the text from the article's first dense region to its last, excluding link lists."""
    lines = _pad_section_breaks(strip_markup(page), block_lines)
    regions = list(_find_dense_regions(lines, block_lines, min_density))
    if not regions:
        return ""
    best_region = max(
        regions, key=lambda region: _score_region([lines[i] for i in region])
    )
    headline_idx = _find_headline(lines, best_region.start)
    section = lines[headline_idx].section
    selected = {headline_idx}.union(
        *(
            r
            for r in regions
            if _is_section_continuation(section, lines[r.start].section)
        )
    )
    return "\n".join(
        line.text
        for i, line in enumerate(
            lines[min(selected) : max(selected) + 1], min(selected)
        )
        if i in selected
        or (line.weight and _is_section_continuation(section, line.section))
    )


def _pad_section_breaks(lines: Sequence[Line], block_lines: int) -> list[Line]:
    """Insert `block_lines` blank lines at each section boundary."""
    padded = []
    for line in lines:
        if padded and padded[-1].section is not line.section:
            padded += [Line("", 0, line.section, False)] * block_lines
        padded.append(line)
    return padded


def _find_dense_regions(
    lines: Sequence[Line], block_lines: int, min_density: int
) -> Iterator[range]:
    """Yield line ranges that start where density reaches `min_density` and end where it is zero.

    Within article markup, any non-link text starts a region. If no block reaches `min_density`, the
    page's highest density is used as the threshold.
    """
    prefix_sums = [0, *accumulate(line.weight for line in lines)]
    prefix_sums += prefix_sums[-1:] * block_lines
    densities = [
        prefix_sums[i + block_lines] - prefix_sums[i] for i in range(len(lines) + 1)
    ]
    threshold = min(min_density, max(densities))
    start = None
    for i, density in enumerate(densities):
        if start is not None and not density:
            yield range(start, i)
            start = None
        elif start is None and density and lines[i].weight:
            if density >= threshold or lines[i].section.is_article:
                start = i


def _score_region(region: Sequence[Line]) -> int:
    section = region[0].section
    signal_count = (
        section.is_article + section.in_main + any(line.is_headline for line in region)
    )
    return sum(line.weight for line in region) * MARKED_TEXT_FACTOR**signal_count


def _find_headline(lines: Sequence[Line], start: int) -> int:
    """Return the headline index for the body beginning at `start`, or `start` if it has none."""
    body = lines[start].section
    for i in range(start, -1, -1):
        section = lines[i].section
        if lines[i].is_headline:
            in_parent = section is body.parent and section.tag not in ("", "body")
            return (
                i if section is body or (in_parent and not body.has_headline) else start
            )
    return start


def _is_section_continuation(section: Element, other: Element) -> bool:
    """Return whether `other` is within `section` or is a sibling with the same tag and classes."""
    if section.covers(other):
        return section.tag not in ("", "body") or other is section
    if section.is_article or not (section.classes or section.tag == "section"):
        return False
    same_tag_and_classes = (other.tag, other.classes) == (section.tag, section.classes)
    return same_tag_and_classes and other.parent is section.parent
