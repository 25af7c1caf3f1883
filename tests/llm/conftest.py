from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents_schema() -> str:
    return "doc_id long, text string, lang string, source string, n_chars long"
