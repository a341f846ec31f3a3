from gazet.llm.license_scan import Templates


def test_notice_with_words_added_at_two_places_is_found():
    # Made-up notice of 30 different words.
    words = [f"word{n}" for n in range(30)]
    text = " ".join([*words[:10], "a", "b", "c", *words[10:20], "d", "e", "f", *words[20:]])
    found, = Templates([("x", " ".join(words))], 3, 3, 4).find(text, 0.8)
    assert found["coverage"] == 1
