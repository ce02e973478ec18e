import os
import sys

import numpy as np

from relata.llm.packing import CACHED_WORDS, WordIds, even_windows, word_ids


def test_word_ids_equal_the_tokenizer():
    words = word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up odd texts: marks from lower-casing, contractions, other white space, special tokens.
    for text in ["", " ", "\n\n", "Hello, hello. HELLO... don't 'S", "İİ. é, é. क़. 각 x² 12,5", "a\tb c\xa0d", "<|endoftext|>, ΟΔΟΣ, wait?!"]:
        expected = words.model.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected


def test_windows_never_overflow():
    sizes = [60] * 7 + [41] * 5 + [1, 100]
    assert np.bincount(even_windows(sizes, 100), sizes).max() <= 100


def test_cached_words_take_little_memory():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.encode(" ".join(f"{a}{b}{c}ing" for a in "bcdfghklmn" for b in "aeiou" for c in "bdfgklmnprst"))
    held = sys.getsizeof(words.known) + sum(sys.getsizeof(x) for pair in words.known.items() for x in pair)
    assert held / len(words.known) * CACHED_WORDS < 100e6
