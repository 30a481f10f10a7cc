"""Names of common licenses, and passages of their full texts.

All are lower-case words with one space between them, as documents are split.
"""

from __future__ import annotations

# What the parts of a Creative Commons license are called: in its short name and
# in web addresses, and in its full name.
_TERMS = {
    "nc": ["noncommercial", "non commercial"],
    "sa": ["sharealike", "share alike"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"],
}


def _creative_commons() -> dict[str, str]:
    names = {"creative commons attribution": "cc-by", "cc0 1 0": "cc0", "publicdomain zero 1 0": "cc0"}
    for terms in (["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        label, full = "-".join(["cc-by", *terms]), ["attribution"]
        for term in terms:
            full = [f"{start} {word}" for start in full for word in _TERMS[term]]
        names |= dict.fromkeys([f"cc by {' '.join(terms)}", f"licenses by {' '.join(terms)}", *full], label)
    return names


# Short names that say which license it is, whatever its version. They must match whole.
NAMES = _creative_commons() | {
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu lgpl": "lgpl",
    "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl",
    "affero general public license": "agpl",
    "gnu agpl": "agpl",
    "agpl 3 0": "agpl",
    "gnu gpl": "gpl",
    "gpl 2 0": "gpl",
    "gpl 3 0": "gpl",
    "mit license": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "apache 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "mpl 2 0": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
}

# Passages from the start to the end of each full text that other licenses do not hold.
PASSAGES = {
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software": "isc",
    "specifically designed to ensure cooperation with the community in the case of network server software": "agpl",
    "your modified version must prominently offer all users interacting with it remotely through a computer network": "agpl",
    "not primarily intended for or directed towards commercial advantage or monetary compensation": "cc-by-nc",
    "must be a creative commons license with the same license elements this version or later": "cc-by-sa",
    "licensor shall mean the copyright owner or entity authorized by the copyright owner that is granting the license": "apache-2.0",
    "you or your shall mean an individual or legal entity exercising permissions granted by this license": "apache-2.0",
    "or within a display generated by the derivative works if and wherever such third party notices normally appear": "apache-2.0",
    "notwithstanding the above nothing herein shall supersede or modify the terms of any separate license agreement you may have executed with licensor regarding such contributions": "apache-2.0",
    "don t include the brackets the text should be enclosed in the appropriate comment syntax for the file format": "apache-2.0",
    "we wish to avoid the danger that redistributors of a free program will individually obtain patent licenses in effect making the program proprietary": "gpl",
    "to prevent this we have made it clear that any patent must be licensed for everyone s free use or not licensed at all": "gpl",
    "if you wish to incorporate parts of the program into other free programs whose distribution conditions are different write to the author to ask for permission": "gpl",
    "if not write to the free software foundation inc 51 franklin street fifth floor boston ma 02110 1301 usa": "gpl",
    "they could even be mouse clicks or menu items whatever suits your program": "gpl",
    "the systematic pattern of such abuse occurs in the area of products for individuals to use which is precisely where it is most unacceptable": "gpl",
    "copyright also means copyright like laws that apply to other kinds of works such as semiconductor masks": "gpl",
    "this requirement modifies the requirement in section 4 to keep intact all notices": "gpl",
    "b requiring preservation of specified reasonable legal notices or author attributions in that material or in the appropriate legal notices displayed by works containing it": "gpl",
    "an entity transaction is a transaction transferring control of an organization or substantially all assets of one or subdividing an organization or merging organizations": "gpl",
    "but first please read https www gnu org licenses why not lgpl html": "gpl",
    "finally software patents pose a constant threat to the existence of any free program": "lgpl",
    "it also provides other free software developers less of an advantage over competing non free programs": "lgpl",
    "therefore subsection 2d requires that any application supplied function or table used by this function must be optional": "lgpl",
    "it may happen that this requirement contradicts the license restrictions of other proprietary libraries that do not normally accompany the operating system": "lgpl",
    "yoyodyne inc hereby disclaims all copyright interest in the library frob a library for tweaking knobs written by james random hacker": "lgpl",
    "the library refers to a covered work governed by this license other than an application or a combined work as defined below": "lgpl",
    "a combined work is a work produced by combining or linking an application with the library": "lgpl",
    "the particular version of the library with which the combined work was made is also called the linked version": "lgpl",
    "b under the gnu gpl with none of the additional permissions of this license applicable to that copy": "lgpl",
    "if you use option 4d0 the installation information must accompany the minimal corresponding source and corresponding application code": "lgpl",
    "if you use option 4d1 you must provide the installation information in the manner specified by section 6 of the gnu gpl for conveying corresponding source": "lgpl",
    "contributor means each individual or legal entity that creates contributes to the creation of or owns covered software": "mpl",
    "for legal entities you includes any entity that controls is controlled by or is under common control with you": "mpl",
    "notwithstanding section 2 1 b above no patent license is granted by a contributor": "mpl",
    "sections 3 1 3 2 3 3 and 3 4 are conditions of the licenses granted in section 2 1": "mpl",
    "such description must be placed in a text file included with all distributions of the covered software under this license": "mpl",
    "nothing in this section shall prevent a party s ability to bring cross claims or counter claims": "mpl",
    "creative commons corporation is not a law firm and does not provide legal services": "cc0",
    "a work made available under cc0 may be protected by copyright and related or neighboring rights copyright and related rights": "cc0",
    "publicity and privacy rights pertaining to a person s image or likeness depicted in a work": "cc0",
    "rights protecting the extraction dissemination use and reuse of data in a work": "cc0",
    "other similar equivalent or corresponding rights throughout the world based on applicable law or treaty and any national implementations thereof": "cc0",
    "no trademark or patent rights held by affirmer are waived abandoned surrendered licensed or otherwise affected by this document": "cc0",
}
