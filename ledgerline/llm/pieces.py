"""SentencePiece models applied to whole corpora, one distinct pre-token at a time.

A pre-token is a run of blanks with the text up to the next blank.  No piece of
a supported model holds a blank after another character, so pieces never cross
pre-tokens and each distinct one needs encoding only once.  Natural text repeats
its words, which makes this several times faster than encoding every text.

``PieceCodec`` also keeps offsets: the model's character map is applied by
longest prefix while the source bytes behind every normalised byte are recorded,
so each piece can be traced to the bytes of the original text it stands for.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterable

import numpy as np

BLANK = "▁"
#: Distinct pre-tokens a worker remembers before it starts afresh.
CACHE_ENTRIES = 400_000
_RUNS = re.compile(r" +[^ ]*")


class CharacterMap:
    """A compiled map from character sequences to their normal form (double-array trie)."""

    def __init__(self, blob: bytes):
        self.units = np.zeros(0, np.uint32)
        self.strings = b""
        if blob:
            (size,) = struct.unpack_from("<I", blob)
            self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
            self.strings = blob[4 + size :]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        units, found = self.units, None
        node = self._offset(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(units) or units[node] & 0x800000FF != data[i]:
                break
            leaf = units[node] >> 8 & 1
            node ^= self._offset(units[node])
            if leaf:
                value = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.strings[value : self.strings.index(b"\0", value)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceCodec:
    """Encodes as the model's own library does, with the source bytes of every piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        spec, pieces = proto.normalizer_spec, proto.pieces
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("only models that mark the blank before a word are supported")
        if any(p.type == ModelProto.SentencePiece.USER_DEFINED for p in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        if any(BLANK in p.piece.lstrip(BLANK) for p in pieces):
            raise ValueError("pieces that span a blank inside are not supported")
        self.processor = SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.dummy_prefix = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces
        self.plain = not spec.precompiled_charsmap and not self.trim and self.dummy_prefix
        self.blank_id = self.processor.piece_to_id(BLANK)
        # Encoding a pre-token goes through a model without map or trimming: the text is normal already.
        spec.precompiled_charsmap, spec.remove_extra_whitespaces, spec.add_dummy_prefix = b"", False, True
        self._encode = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode

    def normalize(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normal form, with the start and end of the source bytes behind each of its bytes.

        A blank put before the text has an empty span.  Blanks stay blanks here.
        """
        source = text.encode()
        if not source:
            return b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.plain:
            out = source.replace(BLANK.encode(), b" ")
            if len(out) == len(source):
                at = np.arange(len(source))
                return b" " + out, np.r_[0, at], np.r_[0, at + 1]
        out, start, end = bytearray(), [], []
        blank_before, at = self.trim, 0
        while at < len(source):
            found = self.map.longest_prefix(source, at) if len(self.map.units) else None
            if found:
                length, new = found
            else:
                length = 1 + sum(source[at] >= x for x in (0xC0, 0xE0, 0xF0))
                new = source[at : at + length]
            new = new.replace(BLANK.encode(), b" ")
            same = new == source[at : at + length]
            for i, byte in enumerate(new):
                if not (self.trim and byte == 32 and blank_before):
                    out.append(byte)
                    start.append(at + i * same)
                    end.append(at + i + 1 if same else at + length)
                blank_before = byte == 32
            at += length
        while self.trim and out[-1:] == b" ":
            del out[-1], start[-1], end[-1]
        if self.dummy_prefix and out:
            out[:0], start[:0], end[:0] = b" ", [0], [0]
        return bytes(out), np.array(start, np.int64), np.array(end, np.int64)

    def pretokens(self, text: str) -> list[str]:
        """Each pre-token less its first blank, which every one but a first without prefix has."""
        if not text:
            return []
        if self.plain:
            text = text.replace(BLANK, " ")
        else:
            text = self.normalize(text)[0].decode()
            if not self.dummy_prefix:
                raise ValueError("models without a blank before the text are not supported")
            text = text[1:]
            if not text:
                return []
        if text[0] == " " or "  " in text:
            return [run[1:] for run in _RUNS.findall(" " + text)]
        return text.split(" ")

    def encode_pretokens(self, pretokens: list[str]) -> list[list[int]]:
        """Ids of each pre-token."""
        return [ids or [self.blank_id] for ids in self._encode(pretokens, num_threads=1)]

    @functools.cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes that each id stands for in a normalised text."""
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        return [
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace(BLANK, " ").encode()
            for i, p in enumerate(pieces)
        ]

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        """Bytes that each id stands for in a normalised text."""
        return np.array([len(s) for s in self.surfaces], np.int64)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The normalised text in UTF-8, without the blank that was put before it."""
        return b"".join(map(self.surfaces.__getitem__, ids))[1:]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte in the UTF-8 source that each piece of a text stands for."""
        if not len(ids):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        if (ids == self.processor.unk_id()).any():
            raise ValueError("spans need a model that falls back to bytes")
        _, start, end = self.normalize(text)
        size = self.sizes[ids]
        stop = np.cumsum(size)
        return start[stop - size].astype(np.int32), end[stop - 1].astype(np.int32)

    def encode_with_spans(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Ids, and the first and end byte in the UTF-8 source that each piece stands for."""
        ids = [i for part in self.encode_pretokens(self.pretokens(text)) for i in part]
        starts, ends = self.spans(text, np.array(ids, np.int32))
        return ids, starts.tolist(), ends.tolist()


@functools.lru_cache(maxsize=4)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model and worker process."""
    return PieceCodec(model)


class PretokenTable(dict):
    """What is known of each distinct pre-token, filled a batch at a time."""

    def __init__(self, describe):
        super().__init__()
        self.describe = describe

    def learn(self, pretokens: Iterable[list[str]]) -> None:
        """Describe those of a batch that are new; forget the others once there are too many."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        new = list(set().union(*pretokens).difference(self))
        self.update(zip(new, self.describe(new), strict=True))
