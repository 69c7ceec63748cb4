"""Predefined queries: functions that take a session and a landing folder and return one DataFrame.

The queries cover 2015 to 2018. Those that write data use a new folder under the session's shared scratch space, or
``output`` if they accept it; ``nichegrid.plans`` runs the same jobs with other dates and persistent outputs.
``sql/<name>.sql`` is the plain DuckDB SQL reference for the query of the same name.
"""
