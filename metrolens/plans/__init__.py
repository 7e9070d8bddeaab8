"""Jobs: each reads the landed tables of a data folder, runs one report or
table build, and returns the result as a DataFrame.  Jobs that store a table
write it under the output folder (see :mod:`metrolens.session`) and return
the stored rows."""
