import pytest

from gazet.llm.license_notices import NOTICES, TELLING
from gazet.llm.license_scan import Templates


@pytest.fixture(scope="module")
def templates():
    return Templates(NOTICES, 3, 3, 4, TELLING)


def test_each_notice_is_found_as_its_own_license(templates):
    for name, text in NOTICES:
        assert [f["license"] for f in templates.find(f"Some words before. {text} And some after it.", 0.8)] == [name]


def test_sibling_without_a_template_is_not_named_as_another(templates):
    # A made-up version of the license.
    text = next(t for n, t in NOTICES if n == "GPL-3.0-or-later").replace("version 3", "version 9")
    assert templates.find(text, 0.8) == []
