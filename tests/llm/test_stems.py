import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyfield.llm.stems import find_stems
from tests.llm.corpus import generate_text


@pytest.mark.parametrize("wanted", [None, [], ["walk", "walk ", "é ", "absent"]])
def test_stems_match_python_reference(wanted):
    texts = [
        "skipped",
        "",
        " Walk, WALKED; walking\nwalk... É!",
        "?",
        "x" * 100,
        generate_text(1, 2000),
    ]
    stems, occurrences = find_stems(
        pa.array(texts)[1:], None if wanted is None else pa.array(wanted, pa.string())
    )
    expected = Counter(
        (text_idx, stem)
        for text_idx, text in enumerate(texts[1:])
        for word in set(re.findall(r"\w+", text.lower()))
        for stem in {f"{word} "[:length] for length in (4, 5, 6, 7, 8, 24)}
        if wanted is None or stem in wanted
    )
    assert {
        (text_idx, stems[stem_idx].as_py()): count
        for text_idx, stem_idx, count, _ in zip(*occurrences)
    } == expected


def test_stem_levels_increase_with_distinct_words_and_shorter_texts():
    texts = [
        "(walk)" + " on" * 149,
        "walk" + " on" * 150,
        "walk walk" + " on" * 599,
        "walk walks" + " on" * 2000,
    ]
    _, occurrences = find_stems(pa.array(texts), pa.array(["walk"]))
    assert occurrences.levels().tolist() == [
        [1, 0, 1, 1],
        [1, 0, 1, 0],
        [1, 0, 0, 0],
        [1, 1, 0, 0],
    ]
