"""DataFrame-to-DataFrame operators over reviews, results and run logs."""
