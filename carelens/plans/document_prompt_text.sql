-- Prompt text per parsed statement: header, parse facts, then each page.
SELECT filename,
       '# Document: ' || filename || chr(10) || 'Parsed: ' || coalesce(extracted_at, '') || ' | Pages: ' ||
       coalesce(CAST(total_pages AS VARCHAR), '') || ' | Chars: ' || coalesce(CAST(total_chars AS VARCHAR), '') ||
       chr(10) || '' || chr(10) ||
       array_to_string(list_transform(pages, lambda p: '## Page ' || coalesce(CAST(p.page_number AS VARCHAR), '') || chr(10)
                                         || coalesce(p.text, '') || chr(10) || ''), chr(10)) AS prompt
FROM parsed_documents WHERE pages IS NOT NULL
