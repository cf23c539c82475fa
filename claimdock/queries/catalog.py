"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from claimdock.queries import claims, history, ledger, loads, mail, sheets

QUERIES = {
    name: function
    for module in (mail, loads, sheets, history, ledger, claims)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
