"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from sparkledger.llm.words import _LOWER, Memo, Words, distinct, find_words, hash_spans

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: Bytes beside which a pre-tokenizer may join or cut differently: apostrophes (contractions) and non-ASCII.
_AWKWARD = np.zeros(256, np.int32)
_AWKWARD[39] = 1
_AWKWARD[128:] = 1
_MARK = "\x01"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _letters_apart(words: Words, awkward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words, those without awkward bytes cut between letters and other characters."""
    letter = _LETTER[words.data]
    at = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    word = np.searchsorted(words.starts, at, "right") - 1
    odd = np.concatenate([[0], np.cumsum(awkward[words.data], dtype=np.int64)])
    plain = odd[words.ends] == odd[words.starts]
    at = at[(word >= 0) & (at > words.starts[word]) & (at < words.ends[word]) & plain[word]] if len(words.starts) else at[:0]
    return np.sort(np.concatenate([words.starts, at])), np.sort(np.concatenate([words.ends, at]))


def _in_a_row(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, between: bytes) -> np.ndarray:
    """The bytes of some spans, with a string behind each."""
    sign, before = np.frombuffer(between, np.uint8), np.cumsum(sizes) - sizes
    each = np.arange(sizes.sum())
    begin = before + np.arange(len(sizes)) * len(sign)
    out = np.empty(len(each) + len(sizes) * len(sign), np.uint8)
    out[np.repeat(begin - before, sizes) + each] = data[np.repeat(starts - before, sizes) + each]
    out[(begin + sizes)[:, None] + np.arange(len(sign))] = sign
    return out


class TokenTable:
    """Token ids of the texts a task reads.

    A tokenizer that drops white space gives each word the same ids wherever
    it stands, so each distinct word is encoded once. Other tokenizers encode
    each text as a whole. The string of a special token gives that token's id,
    as it does when a text is encoded with the tokenizer's own settings.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core is all it has
        from tokenizers import Tokenizer, pre_tokenizers
        self.full = Tokenizer.from_file(path)
        self.bare = Tokenizer(self.full.model)
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        ids = lambda text, by=self.full: by.encode(text, add_special_tokens=False).ids
        self.by_word = ids(" Ab, c1's\ndé.  fg ") == [i for w in ("Ab,", "c1's", "dé.", "fg") for i in ids(w)]
        special = [t.content.encode() for t in self.full.get_added_tokens_decoder().values()]
        # Words that may hold a special token stay whole, as do those with other awkward bytes.
        self.awkward = _AWKWARD.copy()
        self.awkward[[t[0] for t in special]] = 1
        lettered = any(_LETTER[t[0]] for t in special)
        self.cut = self.by_word and not lettered and ids("ab.)cd") == ids("ab") + ids(".)") + ids("cd")
        self.lowered = self.by_word and not lettered and ids("Word") == ids("word") == ids("word", self.bare)
        # A sign of one id that none of the words between the marks contains.
        self.marks = {True: (".", ids(".", self.bare)), False: (_MARK, ids(_MARK))}
        self._forget()

    def _forget(self) -> None:
        self.memo, self.pool = Memo(), np.zeros(0, np.uint32)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Put the ids of each word into the pool, and say where they begin and how many they are.

        Many words share one call, with a mark behind each.
        """
        sizes, spans, size = ends - starts, np.zeros((len(starts), 2), np.int64), len(self.pool)
        letters = np.add.reduceat(_LETTER[_in_a_row(data, starts, sizes, b" ")], np.cumsum(sizes + 1) - sizes - 1, dtype=np.int64) if len(starts) else sizes
        simple = (letters == sizes) & self.lowered
        pool, alone = [self.pool], []
        for some, by, lower in ((np.flatnonzero(simple), self.bare, True), (np.flatnonzero(~simple), self.full, False)):
            sign, mark = self.marks[lower]
            for at in range(0, len(some), 20_000):
                part = some[at:at + 20_000]
                text = _in_a_row(data, starts[part], sizes[part], f" {sign} ".encode())
                text = (_LOWER[text] if lower else text).tobytes().decode("utf-8", "replace")
                ids = np.array(by.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
                cuts = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ids[:0]
                if len(cuts) != len(part):
                    alone.append(part)
                    continue
                begin = np.concatenate([[0], cuts[:-1] + 1])
                spans[part] = np.stack([size + begin, cuts - begin], 1)
                pool.append(ids)
                size += len(ids)
        for i in np.concatenate(alone).tolist() if alone else ():
            text = data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")
            pool.append(np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32))
            spans[i] = size, len(pool[-1])
            size += len(pool[-1])
        self.pool = np.concatenate(pool)
        return spans

    def _spans(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: where its ids begin in the pool, and how many; then the first word of each text."""
        words = find_words(column)
        if self.cut:
            starts, ends = _letters_apart(words, self.awkward)
            words = Words(words.data, words.offsets, starts, ends, np.searchsorted(starts, words.offsets), hash_spans(words.data, starts, ends))
        keys, at, rank = distinct(words.hashes)
        if len(self.memo.keys) > self.memo.limit:
            self._forget()

        def work_out(new: np.ndarray) -> np.ndarray:
            return self._encode(words.data, words.starts[at[new]], words.ends[at[new]])

        spans = self.memo.get(keys, work_out)[rank] if len(keys) else np.zeros((0, 2), np.int64)
        return spans[:, 0], spans[:, 1], words.first

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not self.by_word:
            return np.diff(self.ids(column)[1])
        _, sizes, first = self._spans(column)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(total[first])

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        if not self.by_word:
            texts = ["" if t is None else t for t in column.to_pylist()]
            each = [e.ids for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]
            ends = np.concatenate([[0], np.cumsum([len(e) for e in each], dtype=np.int64)])
            return np.array([i for e in each for i in e], np.uint32), ends
        begin, sizes, first = self._spans(column)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.pool[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])], total[first]
