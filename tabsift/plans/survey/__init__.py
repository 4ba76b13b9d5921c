"""Jobs that turn the manually edited developer survey spreadsheet into clean training sets."""
