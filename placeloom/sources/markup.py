"""Vectorized parsing of XML tags and attributes, avoiding a callback per element.

In well-formed XML every `<` starts a tag, once comments, CDATA sections and processing instructions
are removed. Expat therefore only validates the document, without element handlers, and all tags are
then scanned together: the first attribute of each, then the second, and so on.
"""

import re
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps the opening delimiter of each non-markup section type to its closing delimiter.
CLOSING_DELIMITERS = {b"<!--": b"-->", b"<![CDATA[": b"]]>", b"<?": b"?>"}

_NON_MARKUP_PATTERN = re.compile(
    b"|".join(
        b"%b.*?%b" % tuple(map(re.escape, delimiters))
        for delimiters in CLOSING_DELIMITERS.items()
    ),
    re.DOTALL,
)
# Predefined XML entities.
_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "apos": "'", "quot": '"'}
_ESCAPE_PATTERN = re.compile(r"&([^;]+);|\r\n|[\t\n\r]")
_SPACE = ord(" ")


def validate_and_clean_markup(document: bytes) -> bytes:
    """Validate an XML document and strip its comments, CDATA sections and processing instructions.

    The document must be well-formed UTF-8 with no DOCTYPE declaration, since a DTD could redefine any value.
    """

    def reject_doctype(*_: object) -> None:
        raise ValueError("a document type declaration is not supported")

    if b"\0" in document:
        raise ValueError("the text is not XML in UTF-8")
    parser = expat.ParserCreate("utf-8")
    parser.StartDoctypeDeclHandler = reject_doctype
    parser.Parse(document, True)
    return _NON_MARKUP_PATTERN.sub(b"", document)


class TagIndex:
    """Zero-based index of opening and closing XML tags.

    The input must be the output of `validate_and_clean_markup`, or a slice of it that does not split a tag.
    """

    def __init__(self, markup: bytes):
        self._text = np.frombuffer(markup, np.uint8)
        self._starts = np.flatnonzero(self._text == ord("<"))
        self._ends, self._owners, self._openings, self._closings = self._walk()
        self._name_ends = self._visible_before(self._visible_before(self._openings))

    def named(self, name: str) -> np.ndarray:
        """Return the indices of tags with the given name, in order. Closing tag names start with a slash."""
        tag_indices = self._spelling(name, self._starts + 1, 1)
        next_chars = self._text[self._starts[tag_indices] + 1 + len(name)]
        return tag_indices[
            (next_chars <= _SPACE) | (next_chars == ord("/")) | (next_chars == ord(">"))
        ]

    def close_themselves(self, tag_indices: np.ndarray) -> np.ndarray:
        return self._text[self._ends[tag_indices] - 1] == ord("/")

    def values(self, tag_indices: np.ndarray, attribute: str) -> pa.Array:
        """Return each tag's value for `attribute`, or null if it is missing. `tag_indices` must be ascending."""
        matches = self._spelling(attribute[::-1], self._name_ends, -1)
        matches = matches[
            self._text[self._name_ends[matches] - len(attribute)] <= _SPACE
        ]
        attr_index_by_tag = np.full(len(self._starts), -1)
        attr_index_by_tag[self._owners[matches]] = matches
        is_present = attr_index_by_tag[tag_indices] >= 0
        attr_indices = attr_index_by_tag[tag_indices[is_present]]
        # Split the buffer at the quotes, so every second segment is an attribute value.
        offsets = np.r_[
            0,
            np.column_stack(
                [self._openings[attr_indices] + 1, self._closings[attr_indices]]
            ).ravel(),
        ]
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._text)
        )
        return _unescape_values(
            segments.take(
                pa.array(2 * np.cumsum(is_present) - 1, mask=~is_present)
            ).cast(pa.string())
        )

    def _walk(self) -> tuple[np.ndarray, ...]:
        """Return each tag's end offset, and each attribute's tag index and opening and closing quote offsets.

        Delimiters inside an attribute value are skipped.
        """
        delim_offsets = np.flatnonzero(
            (self._text == ord('"'))
            | (self._text == ord("'"))
            | (self._text == ord(">"))
        )
        delim_chars = self._text[delim_offsets]
        matching_quote = np.zeros_like(delim_offsets)
        for quote in b"\"'":
            quote_indices = np.flatnonzero(delim_chars == quote)
            matching_quote[quote_indices[:-1]] = quote_indices[1:]
        tag_indices = np.arange(len(self._starts))
        cursors = np.searchsorted(delim_offsets, self._starts)
        tag_ends = np.zeros_like(tag_indices)
        attributes = []
        while not attributes or len(tag_indices):
            tag_ends[tag_indices], has_next_attr = delim_offsets[cursors], delim_chars[
                cursors
            ] != ord(">")
            tag_indices = tag_indices[has_next_attr]
            cursors = cursors[has_next_attr]
            attributes.append(
                (
                    tag_indices,
                    delim_offsets[cursors],
                    delim_offsets[matching_quote[cursors]],
                )
            )
            cursors = matching_quote[cursors] + 1
        return tag_ends, *map(np.concatenate, zip(*attributes))

    def _visible_before(self, offsets: np.ndarray) -> np.ndarray:
        offsets = offsets - 1
        whitespace_indices = np.flatnonzero(self._text[offsets] <= _SPACE)
        while len(whitespace_indices):
            offsets[whitespace_indices] -= 1
            whitespace_indices = whitespace_indices[
                self._text[offsets[whitespace_indices]] <= _SPACE
            ]
        return offsets

    def _spelling(self, token: str, offsets: np.ndarray, step: int) -> np.ndarray:
        """Return the indices of the `offsets` where the text matches an ASCII token, read in the direction of `step`."""
        matches = np.flatnonzero(self._text[offsets] == ord(token[0]))
        for index, char in enumerate(token[1:], 1):
            matches = matches[self._text[offsets[matches] + index * step] == ord(char)]
        return matches


def _unescape_values(values: pa.Array) -> pa.Array:
    """Decode entity and character references, and normalize literal line breaks and tabs to spaces.

    Only the few values that contain any of these are rewritten.
    """

    def decode_escape(match: re.Match) -> str:
        if (name := match[1]) is None:
            return " "
        return _ENTITIES.get(name) or chr(
            int(name[2:], 16) if name[1] == "x" else int(name[1:])
        )

    raw_bytes = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    if not np.any((raw_bytes == ord("&")) | (raw_bytes < _SPACE)):
        return values
    is_escaped = pc.match_substring_regex(values, r"[&\t\n\r]").fill_null(False)
    unescaped = [
        _ESCAPE_PATTERN.sub(decode_escape, value)
        for value in values.filter(is_escaped).to_pylist()
    ]
    return pc.replace_with_mask(values, is_escaped, pa.array(unescaped, pa.string()))
