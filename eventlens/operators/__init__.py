"""DataFrame-to-DataFrame operators of the listing pipeline and its reports."""
