"""Reference SQL for the jobs, used to test them against an independent SQL engine.

Each ``sql/<name>.sql`` file states what one job returns, in plain SQL over the raw
tables registered as views under their own names.  Files other than the staging views
may name the staging views and ``mart_movie_financials``; :func:`reference_sql` puts
their definitions in front as common table expressions.
"""

from __future__ import annotations

from importlib import resources

STAGING_VIEWS = (
    "stg_movies",
    "stg_genres",
    "stg_movie_genres",
    "stg_movie_companies",
    "stg_movie_countries",
    "stg_credits_cast",
    "stg_credits_crew",
    "stg_trending",
    "stg_popular",
)

# Views every other reference query may read, in dependency order.
SHARED_VIEWS = STAGING_VIEWS + ("mart_movie_financials",)


def _text(name: str) -> str:
    return resources.files("cinelake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("cinelake.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Complete SQL text for job ``name`` over the raw tables."""
    body = _strip_comments(_text(name))
    if name in STAGING_VIEWS:
        return body
    ctes = [f"{view} as (\n{_strip_comments(_text(view))}\n)" for view in SHARED_VIEWS if view != name]
    if body.lower().startswith("with recursive "):
        return "with recursive " + ",\n".join(ctes) + ",\n" + body[len("with recursive ") :]
    if body.lower().startswith("with "):
        return "with " + ",\n".join(ctes) + ",\n" + body[len("with ") :]
    return "with " + ",\n".join(ctes) + "\n" + body
