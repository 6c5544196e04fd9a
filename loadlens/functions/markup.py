"""XML parsing and escaping on the executors.

Spark's ``xpath`` functions fail on the first malformed document and cannot relate an element to its parent, so
documents are parsed in Arrow batches with the standard library's event-based parser. That parser builds no tree, has no
depth limit and does not fetch external entities.

*Documents* are rows with a ``file_name`` and either ``xml_text`` or, for a file listing, ``folder_uri`` and ``size``.
The parser is fed in chunks, so a listed file is never fully loaded into memory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from loadlens.functions.rows import flat_map_rows
from loadlens.schemas import BOOLEAN, LONG, STRING, build_schema
from loadlens.sources.files import CHUNK_BYTES, read_text_chunks

# Whitespace and disallowed characters, as defined by XML 1.0.
XML_WHITESPACE = " \t\r\n"
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Parsers normalize a literal carriage return to a line feed, so it must be escaped too.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Separates an element's namespace from its local name. XML forbids this character, so neither can contain it.
_SEPARATOR = "\x1f"

CONTENT_COLUMNS = ("xml_text", "folder_uri", "size")


def create_parser() -> expat.XMLParserType:
    """Create a namespace-aware parser. Elements without a namespace are reported by their local name."""
    parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
    parser.buffer_text = True
    return parser


def split_name(element: str) -> tuple[str, str]:
    """Split an element name into its qualifier (namespace plus separator) and its local name."""
    namespace, separator, local_name = element.rpartition(_SEPARATOR)
    return namespace + separator, local_name


def to_clark_notation(name: str) -> str:
    """Convert a name reported by the parser to ``{namespace}name``. Names without a namespace are unchanged."""
    namespace, separator, local_name = name.rpartition(_SEPARATOR)
    return f"{{{namespace}}}{local_name}" if separator else name


def select_content_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "file_name", *(name for name in CONTENT_COLUMNS if name in documents.columns)
    )


def iter_chunks(document: dict) -> Iterator[str]:
    if "xml_text" not in document:
        return read_text_chunks(document["folder_uri"], document["file_name"])
    text = document["xml_text"] or ""
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def is_large(document: dict) -> bool:
    return (document.get("size") or len(document.get("xml_text") or "")) > CHUNK_BYTES


def log_parse_error(file_name: str, error: expat.ExpatError) -> str:
    """Log a warning naming the malformed document and return the error message."""
    logging.getLogger("loadlens").warning(
        "%s is not well-formed XML: %s", file_name, error
    )
    return str(error)


def _split_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int = 64
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit memory use, since parsed documents are many times larger than their text."""
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def parse_documents(
    documents: DataFrame, parse_fn: Callable[[str], object], result_type: DataType
) -> DataFrame:
    """Apply ``parse_fn`` to ``xml_text`` and replace that column with ``parsed`` and ``xml_error``.

    Malformed documents get a null ``parsed`` and are logged by ``file_name``. Other columns pass through.
    """
    arrow_type = to_arrow_type(result_type)

    def try_parse(file_name: str, text: str) -> tuple[object, str | None]:
        try:
            return parse_fn(text), None
        except expat.ExpatError as error:
            return None, log_parse_error(file_name, error)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            files = zip(batch["file_name"], batch["xml_text"])
            results = [
                try_parse(name.as_py(), text.as_py() or "") for name, text in files
            ]
            yield (
                batch.drop_columns("xml_text")
                .append_column(
                    "parsed", pa.array([parsed for parsed, _ in results], arrow_type)
                )
                .append_column(
                    "xml_error", pa.array([error for _, error in results], pa.string())
                )
            )

    schema = build_schema(
        documents.drop("xml_text").schema, parsed=result_type, xml_error=STRING
    )
    return documents.mapInArrow(parse_batches, schema)


def _describe_document(document: dict) -> Iterator[dict]:
    parser = create_parser()
    chunks = iter_chunks(document)
    root_names = []
    char_count = 0

    def capture_root(element: str, _attributes: dict) -> None:
        root_names.append(split_name(element)[1])
        parser.StartElementHandler = None

    parser.StartElementHandler = capture_root
    try:
        for chunk in chunks:
            char_count += len(chunk)
            parser.Parse(chunk, False)
        parser.Parse("", True)
        result = {"well_formed": True, "root_name": root_names[0]}
    except expat.ExpatError as error:
        result = {
            "well_formed": False,
            "xml_error": log_parse_error(document["file_name"], error),
        }
    yield document | result | {
        "xml_text": None,
        "char_count": char_count + sum(map(len, chunks)),
    }


def describe_documents(documents: DataFrame) -> DataFrame:
    """Replace each document's content with ``char_count``, ``well_formed``, ``root_name`` and ``xml_error``."""
    base_schema = documents.drop(*CONTENT_COLUMNS).schema
    schema = build_schema(
        base_schema,
        char_count=LONG,
        well_formed=BOOLEAN,
        root_name=STRING,
        xml_error=STRING,
    )
    return flat_map_rows(documents, _describe_document, schema)


def strip_invalid_xml_chars(text: Column | str) -> Column:
    """Remove characters that are not allowed in XML 1.0."""
    return F.regexp_replace(text, _INVALID_XML_CHARS, "")


def escape_text(text: Column) -> Column:
    """Escape ``text`` so that it round-trips exactly as XML element content."""
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text
