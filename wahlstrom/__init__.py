"""wahlstrom: Spark jobs for civic data.

Landed election sheets, precinct archives, turnout feeds, federal returns,
parliamentary activity documents and video poll responses are turned into
silver and gold tables and analytical reports, all as DataFrame plans.
"""

__version__ = "0.1.0"
