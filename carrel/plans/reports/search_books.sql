FROM books
WHERE lower(author) = 'various hands' AND contains(lower(title), 'atlas')
