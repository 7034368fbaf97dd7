"""Registry of all built-in queries, keyed by name."""

import inspect

from tillworks.queries import (
    cleaning,
    clickstream,
    customers,
    incremental,
    models,
    products,
    quality,
    report_jobs,
    sales,
    storage,
    warehouse,
)

QUERY_MODULES = (
    cleaning,
    quality,
    storage,
    warehouse,
    incremental,
    report_jobs,
    sales,
    customers,
    products,
    clickstream,
    models,
)

QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
