"""Language, toxicity and language-model scores on small made-up corpora."""

import math
import random
import re
from collections import Counter

import pytest

from saleskit.llm import language_id, language_model, toxicity

# made up for the tests: three invented languages, and insults that exist in none
SYLLABLES = {"xa": ["ka", "lo", "mi", "ten"], "xb": ["schr", "und", "ich", "bau"], "xc": ["жо", "пла", "ни", "кра"]}
INSULTS = ["grobnik", "slumpet", "vargoth", "drekkle", "pluzzer"]


def sentence(rng, lang, words=25):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    train = spark.createDataFrame([*rows[:120], (900, None, "xa"), (901, "text", None)], "doc_id long, text string, lang string")
    odd = [(1000, None, "xa"), (1001, "", "xa"), (1002, "12 34 !?", "xa"), (1003, "½ ² ① Ⅷ", "xa")]
    test = spark.createDataFrame([*rows[120:], *odd], "doc_id long, text string, lang string")
    found = language_id.identify_languages(test, language_id.learn_languages(train)).collect()
    assert len(found) == 64
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == ("und" if r.doc_id >= 1000 else r.lang) for r in found)


def test_languages_without_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.learn_languages(none)
    assert model is None
    rows = language_id.identify_languages(spark.createDataFrame([(1, "words")], "doc_id long, text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]


@pytest.fixture(scope="module")
def lexicon(spark):
    rng = random.Random(5)
    plain = ["".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice(["alo", "emi", "oru", "ine"]) for _ in range(150)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=20)
        if i % 2:
            words[rng.randrange(20)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), i % 2))
    return toxicity.learn_lexicon(spark.createDataFrame([*rows, (700, None, 0), (701, "x", None)], "doc_id long, text string, toxic int")), " ".join(plain[:20])


def test_disguised_insults_score_high_and_plain_texts_low(spark, lexicon):
    model, plain = lexicon
    texts = {1: f"{plain} grobnik", 2: f"{plain} GR0BN1K", 3: f"{plain} grоbnik", 4: plain, 5: None, 6: ""}
    found = {r.doc_id: r.score for r in toxicity.weigh(spark.createDataFrame([*texts.items()], "doc_id long, text string"), model).collect()}
    assert found.keys() == texts.keys()
    assert all(0 <= s <= 1 for s in found.values())
    assert min(found[1], found[2], found[3]) >= 0.3 > max(found[4], found[5], found[6])


def test_no_labels_give_an_empty_lexicon(spark):
    model = toxicity.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    [row] = toxicity.weigh(spark.createDataFrame([(1, "words")], "doc_id long, text string"), model).collect()
    assert 0 <= row.score <= 1


def test_base_scores_equal_brute_force_and_contexts_help(spark):
    rng = random.Random(8)
    follow = {w: rng.sample("abcdefghijkl", 2) for w in "abcdefghijkl"}

    def text():
        words = ["a"]
        for _ in range(40):
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    train = {i: text() for i in range(400)} | {900: None, 901: "", 902: "A b c\tÉ"}
    test = {i: text() for i in range(1000, 1040)} | {1100: None, 1101: "never seen", 1102: "a É"}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    counts = Counter(w for t in train.values() for w in tokens(t))
    total = sum(counts.values())
    frame = lambda rows: spark.createDataFrame([*rows.items()], "doc_id long, text string")
    found = language_model.score_texts(frame(test), frame(train)).collect()
    assert len(found) == len(test)
    for row in found:
        words = tokens(test[row.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    known = [r for r in found if r.doc_id < 1100]
    assert sum(r.score for r in known) > 0.6 * sum(r.base_score for r in known)


def test_random_letters_score_below_texts_with_unknown_words(spark):
    rng = random.Random(8)
    train = spark.createDataFrame([(i, sentence(rng, "xb", 60)) for i in range(200)], "doc_id long, text string")
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60))
    # "bauich" and its like are words that the corpus happens to lack, spelled as its words are.
    texts = [(1, sentence(rng, "xb", 60)), (2, " ".join("bauichund" * k for k in (2, 3, 4))), (3, noise)]
    found = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), train).collect()}
    assert found[3] < min(found[1], found[2]) - 3


def test_the_spelling_of_a_word_is_a_chance():
    chances = language_model.np.log10(language_model.np.full(1 << 16, 1 / 256))
    assert language_model.spelled([b"ab", b"", b"c"], chances) == pytest.approx([-3 * math.log10(256), -math.log10(256), -2 * math.log10(256)])


def test_packed_numbers_come_back_whole_and_small():
    np = language_model.np
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 2**64, 50_000, np.uint64))
    packed = language_model.packed_sorted(keys)
    assert (language_model.unpacked_sorted(packed) == keys).all() and len(packed) < 0.85 * keys.nbytes
    values = rng.choice([*np.log10(rng.random(200)), np.nan, 0.0], 50_000)
    packed = language_model.packed_repeats(values)
    assert np.array_equal(language_model.unpacked_repeats(packed, float), values, equal_nan=True) and len(packed) < 0.2 * values.nbytes


def test_words_are_cut_and_hashed_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE", 7)
    texts = ["  A  b\n\nlonger-than-a-piece\t", None, "", "é É a b", "\n"]
    raw, starts = language_model.cut_words(texts)
    [(_, keys), *_], sizes = language_model.runs_of(raw, starts)
    words = [w for t in texts for w in [*(t or "").encode().lower().split(), language_model.END]]
    assert sizes.tolist() == [4, 1, 1, 5, 1]
    assert len({*zip(words, keys.tolist(), strict=True)}) == len({*words}) == len({*keys.tolist()})


def test_scores_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(rows, rows.where("false")).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in found.items()} == {1: (3, 0, 0), 2: (1, 0, 0)}


def test_runs_count_however_large_and_scattered_the_corpus_is(spark):
    # made up: a run of words that occurs six times, each time in another part of two million tokens
    texts = [f"{'filler ' * 330_000}" if i % 2 else "seldom seen words" for i in range(12)]
    train = spark.createDataFrame(spark.sparkContext.parallelize([(i, t) for i, t in enumerate(texts)], 12), "doc_id long, text string")
    [row] = language_model.score_texts(spark.createDataFrame([(1, "seldom seen words")], "doc_id long, text string"), train).collect()
    p_seldom = math.log10((6 - 0.5) / row.train_tokens)
    assert row.score == pytest.approx(p_seldom + 3 * math.log10(5.5 / 6), abs=0.01)


def plain_tree(texts, least, divergence):
    """Score function of the same tree, built from dictionaries of word tuples."""
    cut = [[*t.split(), "\n"] for t in texts]
    n = Counter(tuple(t[i : i + k]) for t in cut for k in range(1, 5) for i in range(len(t) - k + 1))
    once, twice = (sum(len(r) == 1 and c == k for r, c in n.items()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    tokens = sum(map(len, cut))
    root = {r[0]: (c - discount) / tokens for r, c in n.items() if len(r) == 1}
    p, states = {(w,): v for w, v in root.items()}, {}
    for length in (2, 3, 4):
        follow = {}
        for run, count in n.items():
            if len(run) == length and count >= least:
                follow.setdefault(run[:-1], []).append((run, (count - 0.5) / n[run[:-1]], p[run[1:]]))
        for context, runs in follow.items():
            rest, rest_shorter = 1 - sum(r[1] for r in runs), max(1 - sum(r[2] for r in runs), 1e-9)
            nats = sum(own * math.log(own / shorter) for _, own, shorter in runs) + rest * math.log(rest / rest_shorter)
            if n[context] * nats >= divergence:
                states[context] = rest / rest_shorter, {run[-1]: own for run, own, _ in runs}
            p |= {run: own if context in states else shorter for run, own, shorter in runs}

    def score(text):
        words, total = [*text.split(), "\n"], 0
        for i, word in enumerate(words):
            for depth in (3, 2, 1):
                fall_back, own = states.get(tuple(words[i - depth : i]), (1, {})) if i >= depth else (1, {})
                total += math.log10(own.get(word, fall_back))
                if word in own:
                    break
            else:
                total += math.log10(root[word])
        return total

    return score, {len(c) for c in states}, len(states) < sum(len(r) < 4 for r in n)


@pytest.mark.parametrize("most_used", [0, 40, 1 << 20])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, most_used):
    monkeypatch.setattr(language_model, "MOST_USED", most_used)
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 500)
    rng = random.Random(5)
    phrases = [" ".join(rng.choices("abcdefghijkl", k=4)) for _ in range(12)]
    texts = [" ".join(rng.choice([*phrases, *"abcdefghijkl", *"abcdefghijkl"]) for _ in range(30)) for _ in range(80)]
    score, depths, some_left_out = plain_tree(texts, 4, 20.0)
    assert depths == {1, 2, 3} and some_left_out
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(rows, rows).collect()}
    assert found == {i: pytest.approx(score(t)) for i, t in enumerate(texts)}
