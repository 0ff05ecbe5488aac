"""Test report queries on the sample tables against pure-Python reference implementations."""

import html
import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from countinghouse.llm import queries
from countinghouse.llm.decontamination import find_contamination
from countinghouse.llm.documents import read_corpus_table
from tests.llm.corpus import collect_by_doc_id, make_documents_df
from tests.llm.test_repeats import find_duplicate_word_positions


@pytest.fixture(scope="module")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_column_by_id(sample_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_column_by_id(sample_dir, "pages", "html")
    actual = {
        row.page_id: row.text
        for row in queries.extract_page_texts(spark, sample_dir).collect()
    }
    assert actual == {page_id: extract_article(page) for page_id, page in pages.items()}


def test_report_digest_matches_deduplicated_text(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    report = collect_by_doc_id(queries.copied_passage_report(spark, sample_dir))
    for doc_id, duplicate_positions in find_duplicate_word_positions(texts, 50).items():
        words = texts[doc_id].encode().split()
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        assert report[doc_id][1:] == (
            len(words),
            len(duplicate_positions),
            sha256(deduplicated_text).hexdigest(),
        )


def test_flags_verbatim_items_but_not_unrelated_documents(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = read_column_by_id(sample_dir, "benchmark", "text").values()
    item_ngrams = set().union(*map(extract_ngrams, items))
    report = collect_by_doc_id(queries.contamination_report(spark, sample_dir))
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        contains_item = any(item in text for item in items)
        has_ngram_overlap = bool(extract_ngrams(text) & item_ngrams)
        assert contains_item <= report[doc_id].contaminated <= has_ngram_overlap


def test_detects_randomly_edited_items_in_sample_documents(spark, sample_dir):
    """Check recall on synthetic contamination with about 25% of each item's words edited."""
    rng = random.Random(0)
    texts = read_column_by_id(sample_dir, "documents", "text")
    vocabulary = " ".join(texts.values()).split()

    def perturb_word(word: str) -> str:
        random_word = rng.choice(vocabulary)
        return (
            rng.choice(["", random_word, f"{word} {random_word}"])
            if rng.random() < 0.25
            else word
        )

    items = read_column_by_id(sample_dir, "benchmark", "text")
    injected_item_ids = {
        doc_id: rng.choice(list(items)) for doc_id in rng.sample(list(texts), 300)
    }
    for doc_id, item_id in injected_item_ids.items():
        texts[doc_id] += " " + " ".join(map(perturb_word, items[item_id].split()))
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    matches = {
        row[:2]
        for row in find_contamination(
            make_documents_df(spark, texts), benchmark_df
        ).collect()
    }
    assert len(matches & injected_item_ids.items()) >= 0.97 * len(injected_item_ids)
