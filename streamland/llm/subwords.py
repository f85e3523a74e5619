"""Byte-pair encoding of whole texts from fragments between certain cuts.

A byte-pair encoder never joins two bytes that no token of its vocabulary holds
side by side.  Where such a pair stands and the tokenizer also ends a word, the
text can be cut: the fragments' token ids, put together, are the text's.  Texts
repeat most of their fragments, so each batch encodes every distinct fragment
once and looks the rest up.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

BATCH_CHARS = 4_000_000  # of text whose tokens are held at once
BATCH_FRAGMENTS = 50_000
# How byte-level tokenizers part a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space and a word of Latin letters, digits and marks; line breaks may stand inside.
PLAIN = r"\A [!-~\x{a1}-\x{24f}]+(\n[!-~\x{a1}-\x{24f}]+)*\z"


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_batches(texts: list[str], most_chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded total length (a longer text comes alone)."""
    batch, held = [], 0
    for text in texts:
        if batch and held + len(text) > most_chars:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


@cache
def forced_boundaries(path: str) -> str:
    """The ASCII marks that no token of the vocabulary holds right after a letter.

    Special tokens count as tokens.  The tokenizer's own rule ends a word
    between a letter and any mark, so all these pairs are certain cuts.
    """
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    tokens = [*rules["model"]["vocab"], *(token["content"] for token in rules["added_tokens"])]
    held = {pair[1] for token in tokens for pair in re.findall(r"(?=([A-Za-z][!-/:-@\[-`{-~]))", token)}
    return "".join(mark for mark in string.punctuation if mark not in held)


def encode_fragments(tokenizer: Tokenizer, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All fragments' ids in one array, and how many each has."""
    ids, counts = [], []
    for start in range(0, len(fragments), BATCH_FRAGMENTS):
        found = [encoding.ids for encoding in tokenizer.encode_batch_fast(
            fragments[start:start + BATCH_FRAGMENTS], add_special_tokens=False)]
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((x for each in found for x in each), np.uint32, int(counts[-1].sum())))
    return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.empty(0, np.uint32), np.empty(0, np.int64))


@cache
def plain_encoder(path: str) -> tuple[tiktoken.Encoding, list[str], np.ndarray]:
    """A faster encoder with the byte-level vocabulary of a file, for plain words only.

    The file spells bytes as characters: printable ones as themselves, the others
    as the characters from 256 on.  Also returns the special tokens, which it does not know, and for every id
    whether its token begins with a space.
    """
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    special = [token["content"] for token in rules["added_tokens"]]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    spelled = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    numbers = {bytes(map(spelled.get, token)): number for token, number in rules["model"]["vocab"].items()
               if token not in special}
    begins = np.zeros(max(numbers.values()) + 1, bool)
    begins[[number for token, number in numbers.items() if token.startswith(b" ")]] = True
    return tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=numbers, special_tokens={}), special, begins


def encode_spaced_words(path: str, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All words' ids in one array, and how many each has.

    Plain words with a space before them are encoded as one text: a token that
    begins with a space begins a word.  Other fragments go to the tokenizer.
    """
    encoder, special, begins = plain_encoder(path)
    plain = pc.match_substring_regex(words, PLAIN)
    for token in special:
        plain = pc.and_not(plain, pc.match_substring(words, token))
    plain_ids = encoder.encode_to_numpy("".join(words.filter(plain).to_pylist()))
    other_ids, other_counts = encode_fragments(load_tokenizer(path), words.filter(pc.invert(plain)).to_pylist())
    plain = plain.to_numpy(zero_copy_only=False)
    counts = np.empty(len(words), np.int64)
    counts[plain] = np.diff(np.flatnonzero(begins[plain_ids]), append=len(plain_ids))
    counts[~plain] = other_counts
    ids, from_plain = np.empty(int(counts.sum()), np.uint32), np.repeat(plain, counts)
    ids[from_plain], ids[~from_plain] = plain_ids, other_ids
    return ids, counts


def spell_out(pieces: pa.ListArray, encode) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of each text's fragments together: all ids, and the ends of the texts in them.

    ``pieces`` has a list of fragments per text; ``encode`` gives ids and
    counts of the distinct ones.
    """
    coded = pieces.flatten().dictionary_encode()
    ids, counts = encode(coded.dictionary)
    starts = np.cumsum(counts) - counts
    used = coded.indices.to_numpy()
    lengths = counts[used]
    ends = np.cumsum(lengths)
    all_ids = ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts[used] - ends + lengths, lengths)]
    borders = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    return all_ids, np.concatenate([[0], ends])[borders[1:]]


def encode_words(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts under a tokenizer that drops white space and marks word ends.

    A space yields no token, so one can be put at every certain cut; then all
    spaces are cuts.
    """
    tokenizer, marks = load_tokenizer(path), forced_boundaries(path)
    spaced = pa.array(texts, pa.string())
    if marks:
        spaced = pc.replace_substring_regex(spaced, f"([A-Za-z])([{re.escape(marks)}])", r"\1 \2")
    return spell_out(pc.split_pattern(spaced, " "), lambda words: encode_fragments(tokenizer, words.to_pylist()))


def encode_spaced(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts under a byte-level tokenizer, whose words take the space before them along.

    A space after anything but white space begins a word, so the text can be
    cut before it.  Texts with a space after other white space stay whole.
    """
    whole = pa.array(texts, pa.string())
    uncertain = pc.match_substring_regex(whole, r"[\s\x0b\x{85}\p{Z}] ")
    absent = next(mark for mark in map(chr, range(0xE000, 0xF900))
                  if not pc.any(pc.match_substring(whole, mark)).as_py())
    marked = pc.if_else(uncertain, whole, pc.replace_substring(whole, " ", absent + " "))
    return spell_out(pc.split_pattern(marked, absent), lambda words: encode_spaced_words(path, words))
