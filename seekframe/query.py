"""A search query builder over a search table.

``SearchQuery`` collects filters and options the way a search index's query
builder does and turns them into one ``Column`` predicate and a lazy result:

* positive numeric filters on one field (equal, range, greater, less, NULL
  tests) are ORed, even across calls; tag and text filters OR their values
  and AND their calls; negative filters and different fields are ANDed; no
  filter matches everything;
* soft-deleted rows are hidden unless :meth:`with_deleted_rows` is called;
* query terms match as they are written; :meth:`SearchQuery.stemmed` also finds
  other forms of a word, except in fields without stemming;
* the geo filter keeps one circle per field (the last call wins), and so
  does the sort.

Use :func:`search` for a page with its total, :func:`count` and :func:`ids`
for counts and ids, :func:`explain` for the parts of scores, and :func:`matches` to hand the matching rows to an
:class:`seekframe.operators.aggregate.Aggregation`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.functions import filters as fl
from seekframe.functions import geo
from seekframe.functions import text as tx
from seekframe.operators import rank as rk
from seekframe.operators import search as sr
