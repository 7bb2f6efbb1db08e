$top_lines
