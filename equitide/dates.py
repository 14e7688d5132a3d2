"""As-of dates used by the built-in queries.

Loads and analytics take the as-of date as an argument so that results are reproducible.
"""

from datetime import date

# Latest date in the history tables.
AS_OF = date(2024, 6, 30)
# Latest file upload date.
UPLOADS_AS_OF = date(2024, 7, 31)
