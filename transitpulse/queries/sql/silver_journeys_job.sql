WITH docs AS ($documents)
SELECT path, branch, entry_no, source, dt, hr, line, modes, journey FROM ($entries) WHERE hour_start IS NOT NULL
