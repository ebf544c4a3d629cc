"""Hashes of words in a buffer of text."""

import re

import numpy as np

from llm.words import short_hashes


def test_short_hashes_tell_words_apart_wherever_they_lie():
    words = [b"a" * n + end for n in range(90) for end in (b"b", b"c", b"\xc3\xa4")]
    text = b" ".join(words + words[::-1])
    spans = np.array([m.span() for m in re.finditer(rb"\S+", text)])
    hashes = short_hashes(np.frombuffer(text, np.uint8), spans[:, 0], spans[:, 1])
    assert len(set(hashes.tolist())) == len(words)
    assert (hashes == hashes[::-1]).all()
    assert len(short_hashes(np.empty(0, np.uint8), spans[:0, 0], spans[:0, 1])) == 0
