"""Readers: raw JSON pages as the list service returns them."""

import json
import os

from floorline.sources.worklog import feed_revisions, page_items, read_json_pages


def test_json_pages_flatten_like_landed_pages(spark, scratch):
    # A made-up page of two item revisions, one with upper-case field names.
    page = {
        "value": [
            {"id": "7", "eTag": "\"1\"", "fields": {"ID": "7", "OrdemProducao": "O1001#1#1O",
                                                    "Data": "15/01/2025", "Hora": "08:00:00",
                                                    "Modified": "2025-01-15T11:00:00Z",
                                                    "_UIVersionString": "2.0"}},
            {"id": "8", "eTag": "\"3\"", "fields": {"ORDEMPRODUCAO": "1002", "QUANTIDADE": " 12",
                                                    "Modified": "2025-01-15T12:00:00Z"}},
        ],
        "@odata.nextLink": "https://example.invalid/next",
    }
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "page-1.json"), "w") as handle:
        json.dump(page, handle)
    pages = read_json_pages(spark, folder)
    assert pages.count() == 1
    items = {r.item_id: r for r in page_items(pages).collect()}
    assert items["7"].OrdemProducao == "O1001#1#1O" and items["7"].Hora == "08:00:00"
    assert items["8"].OrdemProducao == "1002" and items["8"].Quantidade == " 12"
    assert items["8"].ID is None
    revisions = {r.ID: r for r in feed_revisions(pages).collect()}
    assert set(revisions) == {"7", "8"}
