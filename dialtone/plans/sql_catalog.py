"""Names of the queries that have reference SQL beside their code (``plans/sql/<name>.sql``)."""

from importlib import resources

QUERIES_WITH_SQL = sorted(p.name[:-4] for p in resources.files("dialtone.plans").joinpath("sql").iterdir()
                          if p.name.endswith(".sql"))
