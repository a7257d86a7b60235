"""Named jobs over a folder of tables, each taking a session and the folder."""
