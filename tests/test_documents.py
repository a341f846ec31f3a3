"""Search documents of hand-made registry rows."""

from gazet.operators import documents
from gazet.sources.tables import Registry


def test_texts_of_a_shared_path_are_made_once(spark, write_registry, scratch, monkeypatch):
    folder = write_registry(
        scratch, housetype=[{"name": "Дом"}], apartmenttype=[{"name": "Кв"}],
        house=[{"objectid": 5, "housenum": "7", "housetype": 1}],
        apartment=[{"id_": n, "objectid": n, "number": str(n), "aparttype": 1} for n in range(6, 10)],
        item_adm=[{"id_": n, "objectid": n, "path": [5, n]} for n in range(6, 10)] + [{"id_": 1, "objectid": 5, "path": [5]}, {"id_": 2, "path": []}])
    shared, texts_above = [], documents._texts_above
    monkeypatch.setattr(documents, "_texts_above", lambda paths, *a: (shared.append(paths.count()), texts_above(paths, *a))[1])
    found = {r.struct.id: (r.fulladdress, [(e.lexeme, e.positions) for e in r.fts]) for r in documents.search_documents(Registry.from_folder(spark, folder)).collect()}
    assert found == {
        1: ("дом 7", [("7", [1])]), 2: ("", []), 6: ("дом 7, кв 6", [("6", [2]), ("7", [1])]), 7: ("дом 7, кв 7", [("7", [1, 2])]),
        8: ("дом 7, кв 8", [("7", [1]), ("8", [2])]), 9: ("дом 7, кв 9", [("7", [1]), ("9", [2])])}
    assert shared == [2]  # the house, and the empty path above it
