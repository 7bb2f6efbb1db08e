'([, =])', '\\\1', 'g'
