"""Pair lookups. A *resolver* maps distinct ``(tax_id, unit)`` rows to ``ANSWER_COLUMNS``.

Resolvers can be backed by stored portal pages, a table of answers, a live service, or a log of service replies.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, nullcontext, suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions import markup
from holdercheck.functions.answers import parse_response_cells
from holdercheck.functions.identifiers import pad_tax_id
from holdercheck.operators.entities import PAIR_KEY
from holdercheck.operators.joins import join_summary
from holdercheck.operators.ordering import first_per_key

MAX_TRIES = 3
ANSWER_COLUMNS = ("partner_no", "flag", "error")

# Up to this many units are pushed down to the scan of stored pages, so it can skip non-matching row groups.
MAX_PUSHDOWN_UNITS = 2000

# Element ids, CSS classes and text used to classify and parse portal pages.
RESULT_TABLE_ID = "resultadoTable"
LOGIN_FIELD_ID = "txtLoginUser"
SERVER_ERROR_TEXT = "custom error module"
DIALOG_TITLE_CLASS = "modal-title"
DENIED_TEXT = "acesso negado"

Resolver = Callable[[DataFrame], DataFrame]
LookupFn = Callable[..., tuple[str | None, str | None, str | None]]


def classify_page(page: Column) -> Column:
    """'missing', 'logged out', 'server error', 'access denied' or 'fine'."""
    dialog_title = F.transform(
        F.array(markup.extract_first_by_class(page, DIALOG_TITLE_CLASS)),
        markup.html_to_text,
    )[0]
    return (
        F.when(page.isNull(), "missing")
        .when(markup.has_element(page, LOGIN_FIELD_ID), "logged out")
        .when(page.rlike(f"(?i){SERVER_ERROR_TEXT}"), "server error")
        .when(dialog_title.rlike(f"(?i){DENIED_TEXT}"), "access denied")
        .otherwise("fine")
    )


def parse_page_answers(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the partner and state cells of its result table and the parsed answer."""
    answer_cells = F.slice(
        markup.extract_first_row_cells(F.col("html"), RESULT_TABLE_ID), 3, 2
    )
    cells = pages.withColumn(
        "cells", F.transform(answer_cells, markup.html_to_text)
    ).selectExpr(
        "* EXCEPT (html, cells)",
        "get(cells, 0) AS partner_cell",
        "get(cells, 1) AS state_cell",
    )
    answer_columns = parse_response_cells(F.col("partner_cell"), F.col("state_cell"))
    return cells.withColumns(
        {"answered": F.isnotnull("partner_cell"), **answer_columns}
    )


def make_page_resolver(pages: DataFrame, max_tries: int = MAX_TRIES) -> Resolver:
    """Create a resolver that uses the first page with a result among each pair's ``max_tries`` oldest pages.

    Only the pages of the requested pairs are parsed.
    """

    def resolve(pairs: DataFrame) -> DataFrame:
        join_keys = ["padded", "unit"]
        keyed_pages = pages.withColumn("padded", pad_tax_id("tax_id")).drop("tax_id")
        units = [unit for (unit,) in pairs.select("unit").take(MAX_PUSHDOWN_UNITS + 1)]
        if len(units) <= MAX_PUSHDOWN_UNITS:
            keyed_pages = keyed_pages.filter(F.col("unit").isin(units))
        matched = keyed_pages.join(
            pairs.withColumn("padded", pad_tax_id("tax_id")), join_keys
        )
        parsed = (
            parse_page_answers(matched)
            .select(*PAIR_KEY, "fetched_at", "page_id", "answered", *ANSWER_COLUMNS)
            .distinct()
        )
        try_number = (
            "row_number() OVER (PARTITION BY tax_id, unit ORDER BY fetched_at, page_id)"
        )
        ranked = parsed.selectExpr(
            *PAIR_KEY, *ANSWER_COLUMNS, "answered", f"{try_number} AS tries"
        )
        first_success_or_last_failure = [
            F.desc("answered"),
            F.expr("if(answered, tries, -tries)"),
        ]
        selected = first_per_key(
            ranked.filter(f"tries <= {max_tries}"),
            PAIR_KEY,
            first_success_or_last_failure,
        )
        return selected.drop("answered")

    return resolve


def make_table_resolver(answers: DataFrame) -> Resolver:
    """Create a resolver backed by a table that has at most one row per pair."""
    return lambda pairs: answers.join(pairs, list(PAIR_KEY), "left_semi").selectExpr(
        *PAIR_KEY, *ANSWER_COLUMNS, "1 AS tries"
    )


def _make_session_cache(idle_timeout: float) -> tuple[Callable, Callable]:
    """Return ``(release, acquire)`` functions that cache a session in the Python worker between tasks.

    The session is stored on the timer that closes it after ``idle_timeout`` seconds. The functions are
    closures, so executors do not need to import this package.
    """
    timer_name = f"lookup-session-{uuid.uuid4().hex}"

    def close(idle_sessions: list[tuple[ExitStack, LookupFn]]) -> None:
        with suppress(IndexError):
            idle_sessions.pop()[0].close()

    def release(session: ExitStack, lookup_fn: LookupFn) -> None:
        timer = threading.Timer(idle_timeout, close, [[(session, lookup_fn)]])
        timer.name, timer.daemon = timer_name, True
        timer.start()

    def acquire() -> tuple[ExitStack, LookupFn | None]:
        for timer in threading.enumerate():
            if timer.name == timer_name:
                timer.cancel()
                with suppress(IndexError):
                    return timer.args[0].pop()
        return ExitStack(), None

    return release, acquire


def service(
    open_session: Callable[[], AbstractContextManager[LookupFn]],
    sessions: int = 8,
    max_tries: int = MAX_TRIES,
    retry_on: tuple[type[Exception], ...] = (ConnectionError, TimeoutError),
    reopen_on: tuple[type[Exception], ...] = (PermissionError,),
    pause: float = 0.0,
    keep_alive: float = 50.0,
) -> Resolver:
    """Create a resolver that queries a live service from at most ``sessions`` concurrent tasks.

    ``open_session`` returns a context manager that yields ``lookup_fn(tax_id, unit)``, which returns the
    partner number, flag and error; any extra columns are passed as keyword arguments. Logging in is expensive,
    so each Python worker opens its session lazily and reuses it across tasks, and therefore across chunks and
    batches. The session is closed after ``keep_alive`` idle seconds, or when ``lookup_fn`` raises one of
    ``reopen_on``, for example after a logout.

    An error in ``reopen_on`` or ``retry_on`` counts as a failed try and is followed by a ``pause``-second delay.
    A pair that exhausts its tries gets a null flag. Any other error, or a failure to open a session, fails the
    task. Spark may rerun a task, so lookups must have no side effects.
    """
    arrow_schema = pa.schema(
        [
            *((name, pa.string()) for name in (*PAIR_KEY, *ANSWER_COLUMNS)),
            ("tries", pa.int32()),
        ]
    )
    release_session, acquire_session = _make_session_cache(keep_alive)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        session, lookup_fn = acquire_session()

        def resolve_pair(tax_id: str, unit: str, **extra_columns: object) -> tuple:
            nonlocal lookup_fn
            for tries in range(1, max_tries + 1):
                lookup_fn = lookup_fn or session.enter_context(open_session())
                try:
                    return (
                        tax_id,
                        unit,
                        *lookup_fn(tax_id, unit, **extra_columns),
                        tries,
                    )
                except (*retry_on, *reopen_on) as error:
                    if isinstance(error, reopen_on):
                        lookup_fn = None
                        session.close()
                    time.sleep(pause)
            return (tax_id, unit, None, None, None, max_tries)

        with session:
            for batch in batches:
                rows = [
                    dict(zip(arrow_schema.names, resolve_pair(**pair)))
                    for pair in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            if lookup_fn and keep_alive:
                release_session(session.pop_all(), lookup_fn)

    ddl_schema = "tax_id string, unit string, partner_no string, flag string, error string, tries int"
    return lambda pairs: pairs.repartition(sessions, *PAIR_KEY).mapInArrow(
        resolve_partition, ddl_schema
    )


def make_replay_resolver(replies: DataFrame, max_tries: int = MAX_TRIES) -> Resolver:
    """Create a ``service`` resolver that replays the logged reply for each pair and ``try_no``.

    A try fails if its reply is missing or its ``outcome`` is not 'ok'. Among duplicate replies, the lowest id is used.
    """

    def open_session() -> AbstractContextManager[LookupFn]:
        def replay_lookup(
            tax_id: str, unit: str, script: list[dict | None] | None
        ) -> tuple:
            reply = (script.pop(0) if script else None) or {}
            if reply.get("outcome") != "ok":
                raise (
                    PermissionError
                    if reply.get("outcome") == "logged out"
                    else ConnectionError
                )
            return reply["partner_no"], reply["flag"], reply["error"]

        return nullcontext(replay_lookup)

    reply = F.struct("outcome", *ANSWER_COLUMNS)
    try_numbers = range(1, max_tries + 1)
    reply_sequence = F.array(
        *(
            F.min_by(reply, F.expr(f"if(try_no = {try_no}, id, NULL)"))
            for try_no in try_numbers
        )
    )
    replies_by_pair = replies.groupBy(pad_tax_id("tax_id").alias("padded"), "unit").agg(
        reply_sequence.alias("script")
    )
    resolve = service(
        open_session, replies.sparkSession.sparkContext.defaultParallelism, max_tries
    )
    return lambda pairs: resolve(
        pairs.withColumn("padded", pad_tax_id("tax_id"))
        .join(replies_by_pair, ["padded", "unit"], "left")
        .drop("padded")
    )


def resolve_records(
    records: DataFrame, resolver: Resolver, pairs: DataFrame | None = None
) -> DataFrame:
    """Join each record to its pair's answer and number of ``tries``. Each distinct pair is resolved only once."""
    answers = resolver(records.select(*PAIR_KEY).distinct() if pairs is None else pairs)
    return join_summary(records, answers, PAIR_KEY).fillna(0, ["tries"])
