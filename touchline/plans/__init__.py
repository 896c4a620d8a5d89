"""Jobs that read the input tables of a folder and return a DataFrame;
those that write keep their files in the session's store folder."""
