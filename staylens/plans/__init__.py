"""End-to-end reports.  Each module holds report functions of DataFrames,
``run_*`` wrappers that read the tables from a data folder, and the SQL that
states each report's result: ``popularity``, ``calendar``, ``words``,
``quality``, ``market``, ``feeds`` (batch jobs over the message feeds) and
``session`` (the interactive analysis session)."""
