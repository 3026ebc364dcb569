SELECT enquiry_id, book_id, title, available_copies
FROM enquiries
LEFT JOIN books
    ON lower(books.author) = lower(enquiries.author)
    AND contains(lower(title), lower(title_fragment))
WHERE kind = 'search'
