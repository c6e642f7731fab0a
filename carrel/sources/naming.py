"""Table and column name mappings for source databases that don't use the declared names."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class TableNames(NamedTuple):
    """A source table's name, and a declared-to-source mapping of the column names that differ."""

    table: str
    columns: Mapping[str, str]

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their declared names."""
        return df.withColumnsRenamed(
            {source: declared for declared, source in self.columns.items()}
        )


Naming = Mapping[str, TableNames]

DECLARED_NAMES: Naming = {
    table: TableNames(table, {}) for table in ("authors", "members", "books", "loans")
}

# Name mappings for a French-language lending database.
FRENCH_NAMES: Naming = {
    "authors": TableNames("auteur", {"author_id": "id_auteur", "name": "nom"}),
    "members": TableNames("abonne", {"member_id": "id_abonne", "name": "nom"}),
    "books": TableNames(
        "ouvrage",
        {
            "book_id": "id_ouvrage",
            "title": "titre",
            "author_id": "id_auteur",
            "available": "disponibilite",
        },
    ),
    "loans": TableNames(
        "emprunt",
        {
            "loan_id": "id_emprunt",
            "book_id": "id_ouvrage",
            "member_id": "id_abonne",
            "start_date": "date_debut",
            "end_date": "date_fin",
        },
    ),
}


def get_table_names(table: str, naming: Naming) -> TableNames:
    """Look up a table's source names in ``naming``, defaulting to the declared names."""
    return naming.get(table, TableNames(table, {}))
