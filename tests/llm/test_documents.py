"""Operators on documents against plain Python versions, with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from streamland.llm import (byte_pairs, corpus_scores, language, packing, packing_plan, personal_data,
                            repeated_lines, sharding, simhash, subwords)

WORDS = "the river runs past an old mill where three grey herons wait for small silver fish at dawn".split()
PIECES = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "don't", ".", ",", "<|endoftext|>", "\0", "\x85", "ß", "1",
          "漢", "😀", "", "_", " \n "]


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ",", "ly"]) for _ in range(words))


TEXTS = [None, "", " ", "one", prose(1), prose(1), prose(2), prose(2) + " end", prose(3, 5000), *map(prose, range(4, 20))]


def test_shards_are_contiguous_equal_and_gapless(documents, work, spark):
    rows = documents(TEXTS).selectExpr("*", "coalesce(octet_length(text), 0) + 8L AS size")
    got = sorted(sharding.byte_balanced_shards(rows, work, 5).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == list(range(len(TEXTS))) and got[0].part == 0
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for shard in {r.shard for r in got}:
        mine = [r for r in got if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 5) <= largest
    assert sharding.byte_balanced_shards(rows.limit(0), work, 5).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents, work):
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(TEXTS), work).collect()}
    prints = [plain_fingerprint(text) for text in TEXTS]
    assert [int(got[i].fingerprint, 16) for i in range(len(TEXTS))] == prints
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    assert simhash.keep_first_of_each_group(documents(TEXTS), work).count() == len(set(group))


@pytest.mark.parametrize("spread", [3, 40])
def test_close_fingerprints_connect_every_pair(spark, work, spread):
    """A dense cloud of fingerprints, so both the small and the crowded keys are used."""
    draw = random.Random(spread)
    start = draw.getrandbits(63)
    cloud = {start ^ (1 << draw.randrange(spread)) ^ (1 << draw.randrange(spread)) for _ in range(300)} | {1, 2, 7, 56}
    links = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in cloud], "fingerprint long"), work).collect()
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in links)
    label = {x: x for x in cloud}
    for _ in range(30):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert all(label[a] == label[b] for a in cloud for b in cloud if (a ^ b).bit_count() <= 2)


def test_crowded_fingerprints_one_bit_apart_connect(spark, work):
    cloud = random.Random(2).sample(range(256), 90)
    table = spark.createDataFrame([(x,) for x in cloud], "fingerprint long")
    links = simhash.close_fingerprints(table, work, max_bits=1).collect()
    assert {tuple(sorted(link)) for link in links} == {
        (a, b) for a in cloud for b in cloud if a < b and (a ^ b).bit_count() == 1}


def without_repeated_runs(texts):
    """Every run of 60 characters that stood earlier goes, tried for all pairs of first and last lines."""
    seen, out = set(), []
    for text in texts:
        lines = re.findall(r"(?s).*?(?:(?:\. |\n)(?:\s*\n)?|\Z)", text or "")
        filled, gone = [(i, y) for i, x in enumerate(lines) if (y := x.strip())], set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(x for _, x in filled[a:b + 1])
                if sum(map(len, run)) >= 60:
                    gone |= set(range(filled[a][0], filled[b][0] + 1)) if run in seen else set()
                    seen.add(run)
        out.append(None if text is None else "".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_repeated_runs_go_and_first_ones_stay(documents, work):
    passage = "Herons wait here for fish all day. The mill is old and grey by now. Three boats went past it. "
    texts = [None, "", "A start. " + passage + "Then more.", "Quite another text.\n" + passage + "An end.",
             "x\x01y. " + passage, "\n\n\n\n", (passage * 3)]

    got = repeated_lines.drop_repeated_lines(documents(texts), work).orderBy("doc_id").collect()
    assert [r.text for r in got] == without_repeated_runs(texts)
    assert got[3].text == "Quite another text.\nAn end." and got[3].part == 3


def test_runs_count_by_characters_whatever_their_lines(documents, work):
    line = "One line that is long enough to count on its own, without a stop!!"
    verse = "\n".join(f"word {i}" for i in range(40)) + "\n"
    draw = random.Random(7)
    mixed = ["".join(draw.choice(["a\n", "bc\n", "\n", "def. ", line + "\n", "x" * 25 + "\n"]) for _ in range(30))
             for _ in range(12)]
    texts = [line, line, "Before.\n" + line + "\nAfter.", verse, "Top\n" + verse + "end", *mixed]
    got = [r.text for r in repeated_lines.drop_repeated_lines(documents(texts), work).orderBy("doc_id").collect()]
    assert got == without_repeated_runs(texts)
    assert got[:5] == [line, "", "Before.\nAfter.", verse, "Top\nend"]


def test_passages_go_wherever_they_begin_and_end(documents, work):
    draw = random.Random(11)
    one_line = lambda count: [f"w{draw.randrange(10 ** 6)}" for _ in range(count)]
    shared, signs = one_line(300), "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(90))
    split = [shared, one_line(9) + shared[20:70] + one_line(5), one_line(9) + shared[20:69] + one_line(5),
             one_line(3) + shared[100:180] + one_line(60) + shared[5:90], ["ha"] * 200, one_line(70) * 2]
    seen, want = set(), []
    for words in split:
        gone = set()
        for i in range(len(words) - 49):
            passage = tuple(words[i:i + 50])
            gone |= set(range(i, i + 50)) if passage in seen else set()
            seen.add(passage)
        want.append([word for i, word in enumerate(words) if i not in gone])
    texts = [*map(" ".join, split), "A" + signs + "B", "C" + signs[10:80] + "D"]
    got = [r.text for r in repeated_lines.drop_repeated_lines(documents(texts), work).orderBy("doc_id").collect()]
    assert [text.split() for text in got[:-2]] == want and got[-2:] == [texts[-2], "CD"]
    assert [len(words) for words in want[:4]] == [300, 14, 63, 63]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_counts_of_other_documents(documents, monkeypatch, order):
    monkeypatch.setattr(corpus_scores, "CHUNK_BYTES", 2000)
    got = {r.doc_id: r for r in corpus_scores.backoff_scores(documents(TEXTS), order).collect()}
    split = [(text or "").lower().split() for text in TEXTS]
    grams = [Counter(tuple(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)) for words in split]
    whole, corpus = sum(grams, Counter()), sum(map(len, split))
    for i, words in enumerate(split):
        count = lambda gram: whole[gram] - grams[i][gram]

        def score(gram):
            if len(gram) == 1:
                return (count(gram) or 0.4) / (corpus - len(words))
            return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score(gram[1:])

        want = sum(math.log(score(tuple(words[max(0, at + 1 - order):at + 1]))) for at in range(len(words)))
        assert got[i].n_words == len(words) and got[i].log_score == pytest.approx(want)
    assert corpus_scores.backoff_scores(documents(TEXTS).limit(0), order).count() == 0


def test_personal_data_by_format_and_by_context(documents, work):
    known = ["a@b.cd", "+1 555 123 4567", "10.0.0.1", "e.f@g.hi", "4111 1111 1111 1111", "q@r.st", "t@u.vw",
             "v@w.xy", "10.0.0.2"]  # nine of ten are known, which is the confidence asked for
    texts = [*(f"please note my badge no {x} thanks" for x in [*known, "ZX-99812-B"]), "order 778899 of ZX-99812-B",
             "ZX-99812-B starts this", None, "", "256.1.1.1 and 4111111111111112", "9" * 50000]
    clean = [r.text for r in personal_data.redact(documents(texts), work).orderBy("doc_id").collect()]
    kinds = ["EMAIL", "PHONE", "IP", "EMAIL", "CARD", "EMAIL", "EMAIL", "EMAIL", "IP", "ID"]
    assert clean == [*(f"please note my badge no <{kind}> thanks" for kind in kinds), "order 778899 of <ID>",
                     "<ID> starts this", *texts[12:]]


def test_personal_data_is_learned_along_a_long_chain_of_contexts(documents, work):
    """Each context has nine values that the one before it gave away, and one more; all are made up for the test."""
    badge = lambda step, i: f"ZX-{step}00{i}-B"
    texts = [f"see first note {x}" for i in range(81) for x in [f"user{i}@example.org"]]
    texts += [f"see first note {badge(0, i)}" for i in range(9)]
    for step in range(1, 6):
        texts += [f"see chain{step} note {badge(step - 1, i)}" for i in range(9)]
        texts += [f"see chain{step} note {badge(step, 0)}"]
        texts += [f"see more{step} note user{i}@example.org" for i in range(81)]
        texts += [f"see more{step} note {badge(step, i)}" for i in range(1, 9)]
    clean = [r.text for r in personal_data.redact(documents(texts), work).collect()]
    assert not [text for text in clean if "ZX-" in text]


def test_tokens_equal_the_tokenizers_own(documents):
    draw = random.Random(5)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30))) for _ in range(800)] + [x or "" for x in TEXTS]
    for name, encode in (("word_bpe_49k", subwords.encode_words), ("byte_bpe_50k", subwords.encode_spaced)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
        ids, ends = encode(texts, path)
        want = subwords.load_tokenizer(path).encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [x.ids for x in want]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = subwords.load_tokenizer(path)
    for r in byte_pairs.encode_and_decode(documents(TEXTS), path).collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(documents, work):
    path = packing.tokenizer_file()
    rows = packing.training_sequences(documents(TEXTS), work, path).collect()
    tokenizer, sequences = subwords.load_tokenizer(path), {}
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in mine[1:])
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def fewest_sequences(counts):
    """A lower bound: pieces over half a sequence never share one, and the shorter ones fill what they leave."""
    lengths, best = np.arange(len(counts)), 0
    for least in range(1, 1025):
        alone, long = counts[2049 - least:].sum(), slice(1025, 2049 - least)
        room = (counts[long] * (2048 - lengths[long])).sum()
        rest = (counts[least:1025] * lengths[least:1025]).sum() - room
        best = max(best, alone + counts[long].sum() + max(0, -(-rest // 2048)))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_comes_close_to_the_bound(seed):
    draw = np.random.default_rng(seed)
    counts = np.r_[0, draw.integers(0, 400, 2048) * (draw.random(2048) < 0.3)]
    plan = packing_plan.packing_plan(counts, 2048)
    used = 0
    for length in np.flatnonzero(counts):
        mine = plan[plan[:, 0] == length]
        runs = np.diff(np.r_[mine[:, 1], counts[length]])
        assert mine[0, 1] == 0 and (runs > 0).all()
        used = max(used, int((mine[:, 2] + runs).max()))
    assert fewest_sequences(counts) <= used <= 1.01 * fewest_sequences(counts)


def test_languages_are_told_apart_on_unseen_texts(spark):
    samples = {"en": "the and with this that have from they which would", "de": "der und nicht eine auch werden über für sich",
               "fr": "les des une pour dans avec être cette nous", "es": "los una para con por está como pero también"}
    draw = random.Random(3)
    text = lambda lang: " ".join(draw.choices(samples[lang].split(), k=30))
    rows = [(text(lang), lang) for lang in samples for _ in range(40)] + [(None, "en"), ("abc", None), ("12", "en")]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.predict(text(lang))[0] == lang for lang in samples for _ in range(25))
    assert model.predict(None) == model.predict("") == model.predict("12 !") == ("und", 0.0)
    assert 0 <= model.predict("x")[1] <= 1


def test_language_training_ignores_layout_and_copies(spark):
    rows = [(prose(i, 40), "en" if i % 2 else "de") for i in range(60)]
    train = lambda rows, parts: language.train_language_model(
        spark.createDataFrame(rows, "text string, lang string").repartition(parts), 20)
    model, other = train(rows, 1), train(rows[::-1] + rows[:1] * 500, 7)
    assert model.languages == ["de", "en"] and np.array_equal(model.weights, other.weights)
    assert train([], 2).predict("some text") == ("und", 0.0)


def test_digest_of_no_personal_data_is_that_of_an_empty_text(documents, work):
    found = personal_data.find_personal_data(documents([None, "nothing here"]), work)
    assert {r[0] for r in found.select(personal_data.F.sha2(personal_data.spelled(found.spans), 256)).collect()} == {
        hashlib.sha256(b"").hexdigest()}


def test_contexts_are_whole_words_of_any_length(spark):
    # Made-up texts with the place of a number in them, and the words before it.
    long = "x" * 50
    cases = [(f"the {long} badge 12345", f"{long} badge "), (f"a b{' ' * 90}12345", f"a b{' ' * 90}"), ("12345", ""),
             ("Badge 12345", "badge "), (f"{long}{long}12345", f"{long}{long}"), (f"u {'y' * 2000} no: 12345", f"{'y' * 2000} no: ")]
    table = spark.createDataFrame([(i, text, text.index("12345")) for i, (text, _) in enumerate(cases)], "i int, text string, at int")
    got = table.select("i", personal_data.context_of(table.text, table.at)).collect()
    assert {row[0]: row[1] for row in got} == {i: context for i, (_, context) in enumerate(cases)}
