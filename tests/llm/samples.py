"""Small test corpora. All text is synthetic, including the deliberate edge cases and malformed samples."""

import random

from hypothesis import strategies

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# For each synthetic language: its common words, and the syllables used to generate all other words.
LANGUAGES = {
    "ka": (
        "ka to mi no wa de".split(),
        "ka ki ku ta to na ni mi mo ra ri ya shi tsu".split(),
    ),
    "sv": (
        "och att det är på en".split(),
        "str ång sk är ön bl ing het för dag lig sj kv ed".split(),
    ),
    "ру": (
        "и в не на что он".split(),
        "ст ра но во пр ки ло ть ся ме да зе жи чу".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!! ...",
    "  two  blanks,\ttab \n\n and\r\nline ends  ",
    "it's they're we'Re 'll ''s !'t I'M \n'd x'",
    "a<|endoftext|> b <|endoftext|><|endoftext|>'s <s></s><unk> <|endof",
    "no\u00a0break \u2003em\u3000wide \u0085next \x1c \u2028 zero\u200bwidth",
    "İstanbul ΟΔΟΣ ß e\u0301 漢字かな 한글 😀👩‍👩‍👧 𝒜 ٣ Ⅷ ½",
    "nul\x00byte \ufffd ▁marked▁▁ \ufeff",
    "same\nsame\n\n\n \n \nsame\nsame \nother # * $ % & | < >",
    "la la la la la",
    " " * 70 + "x" + " " * 17,
    "a" * 5000,
    "-=" * 700,
]

# Short texts built from fragments on which tokenizers tend to disagree.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [
            *" \n\t\r'.!1aestmdé漢😀▁\u00a0\u3000",
            "  ",
            "re",
            "ll",
            "ve",
            "the",
            "<|endoftext|>",
        ]
    )
    | strategies.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def generate_prose(lang, n_words, seed):
    rng = random.Random(seed)
    common_words, syllables = LANGUAGES[lang]

    def generate_word():
        word = (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, n_replacements, seed):
    """Return `text` with `n_replacements` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def generate_corpus(n_docs, word_count_range=(60, 200)):
    """Generate `documents` rows containing clean prose."""
    rng = random.Random(n_docs)
    languages = list(LANGUAGES)
    texts = [
        generate_prose(languages[doc_id % 3], rng.randint(*word_count_range), doc_id)
        for doc_id in range(n_docs)
    ]
    return [
        (doc_id, text, languages[doc_id % 3], f"src{doc_id % 4}", len(text))
        for doc_id, text in enumerate(texts)
    ]


def make_texts_df(spark, texts, first_id=0):
    return spark.createDataFrame(
        list(enumerate(texts, first_id)), "doc_id long, text string"
    )
