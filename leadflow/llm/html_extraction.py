"""Extract the main text of web pages using a wrapper inferred for each host.

Every page contributes to its host's wrapper. Each task builds partial wrappers from its partition,
and these are merged in two stages so that no single task has to process all of a large host's pages.
A second scan matches each page against its wrapper. See ``wrappers`` and ``html_article``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_partition_rows
from leadflow.llm.html_article import extract_article_text
from leadflow.llm.text import text_or_empty
from leadflow.llm.wrappers import (
    Term,
    dumps,
    generalise,
    loads,
    page_wrapper,
    finalize_wrapper,
)
from leadflow.operators.joins import lookup
from leadflow.scratch import materialize_with_metrics

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MAX_OPEN_HOSTS = 256
_MERGE_FAN_IN = 64
_MAX_BROADCAST_BYTES = 32 << 20
_PARTIAL_WRAPPER_SCHEMA = "host string, wrapper string"


def infer_wrappers(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its ``pages`` count, JSON ``wrapper`` and readable wrapper ``expression``."""
    host_pages_df = pages.select(
        _extract_host(url_col).alias("host"), _valid_utf8_html(html_col)
    ).filter(F.isnotnull("host"))
    partial_df = map_partition_rows(
        host_pages_df, _infer_partition_wrappers, _PARTIAL_WRAPPER_SCHEMA
    )

    def merge_partial(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((host, dumps(wrapper)) for host, wrapper in _merged(rows))

    def merge_final(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (host, wrapper.pages, dumps(finalize_wrapper(wrapper)), str(wrapper))
            for host, wrapper in _merged(rows)
        )

    salt = F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_FAN_IN))
    premerged_df = map_partition_rows(
        partial_df.repartition("host", salt).sortWithinPartitions("host", "wrapper"),
        merge_partial,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    by_host_df = premerged_df.repartition("host").sortWithinPartitions(
        "host", "wrapper"
    )
    return map_partition_rows(
        by_host_df,
        merge_final,
        "host string, pages long, wrapper string, expression string",
    )


def extract_articles(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row of ``pages``.

    The text contains the headline and blocks in document order, one per line, with character
    references decoded and whitespace normalised. ``wrappers`` is the output of ``infer_wrappers`` and
    is inferred from ``pages`` by default. The join broadcasts it if its measured size is small enough.

    Null or empty pages and pages without an article produce ``''``. Pages with a null URL or unknown
    host are processed without a site wrapper. Long pages and malformed markup are parsed in full, and
    IDs may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_col=url_col, html_col=html_col)
    # A wrapper inferred from a single page adds no information beyond the page itself.
    wrappers_df, metrics = materialize_with_metrics(
        wrappers.filter("pages > 1").select("host", "wrapper"),
        bytes=F.zeroifnull(F.sum(F.octet_length("host") + F.octet_length("wrapper"))),
    )
    host_pages_df = pages.select(
        F.col(id_col).alias("page_id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        _valid_utf8_html(html_col),
        _extract_host(url_col).alias("host"),
    )
    joined_df = lookup(
        host_pages_df,
        (
            F.broadcast(wrappers_df)
            if metrics["bytes"] <= _MAX_BROADCAST_BYTES
            else wrappers_df
        ),
        "host",
    )
    id_type = host_pages_df.schema["page_id"].dataType.simpleString()
    return map_partition_rows(
        joined_df.drop("host"),
        _extract_partition_articles,
        f"page_id {id_type}, url string, text string, n_chars long",
    )


def _extract_host(url_col: str) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(F.col(url_col).cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )


def _valid_utf8_html(html_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(html_col)).alias("html")


def _infer_partition_wrappers(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a partition's partial wrappers, flushing the least recently used host when over the host limit."""
    wrappers: dict[str, Term] = {}
    for host, html in pages:
        wrappers[host] = generalise(wrappers.pop(host, None), page_wrapper(html))
        if len(wrappers) > _MAX_OPEN_HOSTS:
            lru_host = next(iter(wrappers))
            yield lru_host, dumps(wrappers.pop(lru_host))
    yield from ((host, dumps(wrapper)) for host, wrapper in wrappers.items())


def _merged(partial_wrappers: Iterator[tuple]) -> Iterator[tuple[str, Term]]:
    for host, rows in groupby(partial_wrappers, itemgetter(0)):
        yield host, reduce(generalise, (loads(wrapper) for _, wrapper in rows))


def _extract_partition_articles(pages: Iterator[tuple]) -> Iterator[tuple]:
    load_wrapper = lru_cache(_MAX_OPEN_HOSTS)(loads)
    for page_id, url, html, wrapper in pages:
        text = extract_article_text(html, wrapper and load_wrapper(wrapper))
        yield page_id, url, text, len(text)
