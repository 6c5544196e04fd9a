"""Parse and generate XML request logs, in which each ``CMD`` element is a call and its parent is the full request."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from sys import maxsize
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadlens.functions import markup
from loadlens.functions.markup import (
    XML_WHITESPACE,
    escape_text,
    create_parser,
    strip_invalid_xml_chars,
)
from loadlens.functions.rows import flat_map_rows
from loadlens.functions.text import fingerprint
from loadlens.operators.traces import CALL_STARTED
from loadlens.schemas import INT, STRING, build_schema
from loadlens.sources.folders import REQUEST_LOG_PATTERN

COMMAND_ELEMENT = "CMD"

_LOG_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n<CAPTURE>\n'
_LOG_REQUEST_TEMPLATE = (
    '<REQUEST event_id="%d" session_id="%d"><CMD>%s</CMD></REQUEST>\n'
)
_LOG_FOOTER = "</CAPTURE>\n"


def _find_min_parent_depth(chunks: Iterable[str]) -> int:
    """Check that the document is well-formed and return the minimum depth of a command's parent (the root is 1)."""
    parser, depth, min_depth = create_parser(), 0, maxsize

    def start_element(name: str, _attributes: dict) -> None:
        nonlocal depth, min_depth
        min_depth, depth = (
            min(min_depth, depth) if name == COMMAND_ELEMENT else min_depth
        ), depth + 1

    def end_element(_name: str) -> None:
        nonlocal depth
        depth -= 1

    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    for chunk in chunks:
        parser.Parse(chunk, False)
    parser.Parse("", True)
    return min_depth


def _iter_command_parents(
    log: dict, attributes: Sequence[str], min_depth: int = 0
) -> Iterator[dict]:
    """Yield each element with child commands once it closes. Text is retained only at ``min_depth`` or deeper.

    Whitespace-only text nodes are treated as indentation and skipped. The handlers run for every tag and dominate
    the runtime, so open elements are stored as plain tuples.
    """
    file_name, parsed_requests, text_nodes, text_buffer, command_count = (
        log["file_name"],
        [],
        [],
        [],
        0,
    )
    # Entries are (command, child commands, first text node index, attributes). The first entry is the document node.
    element_stack = [(None, [], 0, {})]

    def flush_text_buffer() -> None:
        text = "".join(text_buffer)
        text_buffer.clear()
        if text.lstrip(XML_WHITESPACE) and len(element_stack) > min_depth:
            text_nodes.append(text)
            command, _, _, _ = element_stack[-1]
            if command:
                command.setdefault("command_text", text)

    def start_element(name: str, element_attributes: dict[str, str]) -> None:
        nonlocal command_count
        if text_buffer:
            flush_text_buffer()
        command = None
        if name == COMMAND_ELEMENT:
            command_count += 1
            command = {"request_no": command_count}
            _, siblings, _, _ = element_stack[-1]
            siblings.append(command)
        element_stack.append((command, [], len(text_nodes), element_attributes))

    def end_element(_name: str | None = None) -> None:
        if text_buffer:
            flush_text_buffer()
        _, commands, text_start, element_attributes = element_stack.pop()
        if commands:
            request = {
                "file_name": file_name,
                "commands": commands,
                "request_text": "".join(text_nodes[text_start:]),
            }
            for name in attributes:
                request[name] = element_attributes.get(name)
            parsed_requests.append(request)
        if len(element_stack) <= min_depth:
            text_nodes.clear()

    parser = create_parser()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (start_element, end_element, text_buffer.append)
    parser.CommentHandler = parser.ProcessingInstructionHandler = (
        lambda *_args: flush_text_buffer()
    )
    for chunk in markup.iter_chunks(log):
        parser.Parse(chunk, False)
        yield from parsed_requests
        parsed_requests.clear()
    parser.Parse("", True)
    end_element()
    yield from parsed_requests


def _read_log(log: dict, attributes: Sequence[str]) -> Iterable[dict]:
    """Parse a log into requests, or return a single error record if it is malformed.

    To avoid partial output, small logs are parsed eagerly and large logs are validated before being streamed.
    """
    try:
        if markup.is_large(log):
            return _iter_command_parents(
                log, attributes, _find_min_parent_depth(markup.iter_chunks(log))
            )
        return list(_iter_command_parents(log, attributes))
    except expat.ExpatError as error:
        return [
            {
                "file_name": log["file_name"],
                "xml_error": markup.log_parse_error(log["file_name"], error),
            }
        ]


def parse_request_logs(
    documents: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`extract_requests`, plus one per malformed log with ``file_name`` and ``xml_error``."""
    commands_type = ArrayType(build_schema(request_no=INT, command_text=STRING))
    string_fields = dict.fromkeys(
        ["file_name", "request_text", "xml_error", *attributes], STRING
    )
    logs = markup.select_content_columns(
        documents.filter(F.col("file_name").rlike(REQUEST_LOG_PATTERN))
    )
    parents = flat_map_rows(
        logs,
        partial(_read_log, attributes=tuple(attributes)),
        build_schema(commands=commands_type, **string_fields),
    )
    return parents.withColumn("identity", fingerprint(F.lower("request_text"))).select(
        "file_name",
        F.inline_outer("commands"),
        "request_text",
        "identity",
        *attributes,
        "xml_error",
    )


def extract_requests(documents: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per command, numbered from 1 within its file, with the given ``attributes`` of its parent.

    ``command_text`` is the command's first direct text node and ``request_text`` is its parent's full text.
    ``identity`` is a case-insensitive hash of the request text. Each parent's text is read and hashed only once, even
    if it has multiple commands.
    """
    return (
        parse_request_logs(documents, attributes)
        .filter(F.isnull("xml_error"))
        .drop("xml_error")
    )


def format_traced_requests(events: DataFrame) -> DataFrame:
    """Format each call-start trace event as an XML ``request``, dropping calls whose sanitized text is blank."""
    text = strip_invalid_xml_chars("text_data")
    request = F.format_string(
        _LOG_REQUEST_TEMPLATE, "event_id", "session_id", escape_text(text)
    )
    return events.filter(
        (F.col("event_class") == CALL_STARTED)
        & (F.btrim(text, F.lit(XML_WHITESPACE)) != "")
    ).select("session_id", "event_id", request.alias("request"))


def build_request_log_chunks(
    requests: DataFrame, files: DataFrame, file_name: Column
) -> DataFrame:
    """Convert :func:`format_traced_requests` output into chunks for :func:`~loadlens.sources.folders.write_files`.

    Each entry in ``files`` becomes one log with its own header and footer.
    """
    body = requests.withColumns(
        {"file_name": file_name, "section": F.lit(1)}
    ).withColumnRenamed("request", "text")
    header_footer_expr = F.stack(
        *map(F.lit, (2, 0, _LOG_HEADER, 2, _LOG_FOOTER))
    ).alias("section", "text")
    header_footer_rows = files.select("file_name", header_footer_expr)
    return body.unionByName(header_footer_rows, allowMissingColumns=True).select(
        "file_name",
        F.struct("section", "session_id", "event_id").alias("position"),
        F.encode("text", "UTF-8").alias("content"),
    )
